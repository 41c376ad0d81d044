"""Text preprocessing operators for language model training. The warehouse does not use them.

Unless documented otherwise, each operator returns one row per input row, including duplicates. It
passes through the input columns listed in `keep` and ignores all others, regardless of name. If a
passthrough column has the same name as an output column, the output column replaces it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
