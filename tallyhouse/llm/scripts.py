"""Detect Unicode scripts by code point range and split text into single-script words."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.segments import as_binary, sizes_to_bounds, from_binary

# Unicode blocks of the common scripts. Letters outside these blocks map to `OTHER_SCRIPT`.
SCRIPTS = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_SCRIPT, OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPTS) + 2
# Unicode has no letters beyond its first four planes.
_CODE_POINT_LIMIT = 0x40000


def script_table() -> np.ndarray:
    """Build a table of script ids by code point; anything but a letter or mark is `NO_SCRIPT`."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    table[:_CODE_POINT_LIMIT] = OTHER_SCRIPT
    for script_id, blocks in enumerate(SCRIPTS.values(), start=OTHER_SCRIPT + 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    categories = map(unicodedata.category, map(chr, range(_CODE_POINT_LIMIT)))
    table[:_CODE_POINT_LIMIT] *= np.fromiter(
        (category[0] in "LM" for category in categories), bool
    )
    return table


class ScriptRuns:
    """Lowercased words in a batch of texts, each a maximal run of letters from one script.

    Word j spans code points `starts[j]:ends[j]` of text `owner[j]`. Words are dictionary-encoded:
    `spelling[j]` indexes the distinct words, stored in `letters` and delimited by `letter_bounds`.
    """

    def __init__(self, texts: pa.Array, script_lookup: np.ndarray):
        padded = pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
        code_points = np.frombuffer(
            from_binary(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        script_ids = script_lookup.take(code_points)
        run_bounds = np.concatenate(
            [
                [0],
                np.flatnonzero(script_ids[1:] != script_ids[:-1]) + 1,
                [len(code_points)],
            ]
        )
        word_idx = np.flatnonzero(script_ids[run_bounds[:-1]] != NO_SCRIPT)
        encoded = as_binary(code_points, run_bounds).take(word_idx).dictionary_encode()

        self.spelling = encoded.indices.to_numpy()
        self.letters, self.letter_bounds = from_binary(encoded.dictionary, "<u4")
        self.scripts = script_lookup.take(self.letters[self.letter_bounds[:-1]])
        text_bounds = sizes_to_bounds(pc.utf8_length(padded).to_numpy())
        word_counts = np.diff(np.searchsorted(run_bounds[word_idx], text_bounds))
        self.owner = np.repeat(np.arange(len(texts)), word_counts)
        self.starts = run_bounds[word_idx] - text_bounds[self.owner]
        self.ends = run_bounds[word_idx + 1] - text_bounds[self.owner]
