"""A reversible chat template and its round-trip validation.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][ANSWER]Hi</s>[ROLE]tool[/ROLE]42[/TURN]

If a message contains one of these control strings, its first character is escaped as `&lt;` or
`&#91;`. An ampersand that could be mistaken for an escape sequence is escaped as `&amp;`.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.tasks import Batches, split_batches
from tallyhouse.runtime import materialize

BOS_TOKEN = "<s>"
# Opening and closing delimiters for the standard roles. Custom roles are rendered by name.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
CUSTOM_ROLE_DELIMITERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    *CUSTOM_ROLE_DELIMITERS,
)

_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_UNESCAPES = {escaped: character for character, escaped in _ESCAPES.items()}
_ROLE_BY_DELIMITER = {opening: role for role, (opening, _) in ROLE_DELIMITERS.items()}
_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile("|".join(_UNESCAPES))
_UNSAFE_PATTERN = re.compile("|".join(map(re.escape, (*CONTROL_STRINGS, *_UNESCAPES))))
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean"""


def escape(text: str) -> str:
    """Escape all control strings in `text` so that `unescape` can restore them."""
    if not any(character in text for character in _ESCAPES):
        return text
    return _UNSAFE_PATTERN.sub(lambda match: _ESCAPES[match[0][0]] + match[0][1:], text)


def unescape(text: str) -> str:
    """Restore the original text from the output of `escape`."""
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def render(messages: Sequence[dict]) -> str:
    """Render messages as a single string with role delimiters and escaped text."""
    output = [BOS_TOKEN]
    for message in messages:
        role = message["role"]
        text = escape(message["text"])
        if role in ROLE_DELIMITERS:
            output += ROLE_DELIMITERS[role][0], text, ROLE_DELIMITERS[role][1]
        else:
            output += (
                CUSTOM_ROLE_DELIMITERS[0],
                escape(role),
                CUSTOM_ROLE_DELIMITERS[1],
                text,
                CUSTOM_ROLE_DELIMITERS[2],
            )
    return "".join(output)


def parse(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield (role, text) for each turn in `render` output, or in a slice of complete turns."""
    segments = _CONTROL_PATTERN.split(formatted_text)
    for before, delimiter, after in zip(segments[::2], segments[1::2], segments[2::2]):
        if delimiter in _ROLE_BY_DELIMITER or delimiter == CUSTOM_ROLE_DELIMITERS[1]:
            yield _ROLE_BY_DELIMITER.get(delimiter) or unescape(before), unescape(after)


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Hash the output of `format_conversations` with `render` for comparison with its source.

    For each conversation, `turns_sha256` covers the role, newline, text and newline of the
    `n_turns` parsed turns. `loss_sha256` covers the `loss_chars` unescaped code points in the loss
    mask. Single-part conversations are hashed without a shuffle. Hashing is sequential, so the
    parts of a longer conversation are shuffled to one partition and streamed in order.
    """
    parts_df = formatted_df.select(
        "text", "conv_id", "part", "whole", "turns", "rewrites_history"
    )
    schema = StructType.fromDDL(_DIGEST_SCHEMA)
    staging_schema = StructType([*parts_df.schema]).add("digest", schema)
    arrow_schema, arrow_staging_schema = map(to_arrow_schema, (schema, staging_schema))

    def digest_single_part(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows = [
                (
                    {"digest": _digest_conversation(part["conv_id"], [part])}
                    if part["whole"]
                    else part
                )
                for part in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_staging_schema)

    def digest_multi_part(batches: Batches) -> Batches:
        parts = (part for batch in split_batches(batches) for part in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(parts, itemgetter("conv_id"))
        )
        while chunk := list(islice(digests, 1000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    staging_df = materialize(
        parts_df.mapInArrow(digest_single_part, staging_schema), "digests"
    )
    single_part_digests = staging_df.where("digest IS NOT NULL").select("digest.*")
    multi_part_df = staging_df.where("NOT whole").drop("digest")
    sorted_parts = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return single_part_digests.union(sorted_parts.mapInArrow(digest_multi_part, schema))


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for role, text in parse(part["text"]):
            turns_hasher.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for turn in filter(itemgetter("loss"), part["turns"]):
            text = unescape(part["text"][turn["text_start"] : turn["text_end"]])
            loss_hasher.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(part["text"])
        totals["rewrites_history"] |= part["rewrites_history"]
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}
