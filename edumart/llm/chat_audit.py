"""Parse ChatML text back into conversations to verify that formatting neither lost nor added content."""

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_rows, iter_rows
from edumart.llm.chat import CHATML, TURN_END, TURN_START

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and text of each turn. Raise `ValueError` on any text outside a turn."""
    position = 0
    while position < len(text):
        if not (match := _TURN_PATTERN.match(text, position)):
            raise ValueError(f"no turn starts at character {position}")
        yield CHATML.escaper.unescape_role(match[1]), CHATML.escaper.unescape(match[2])
        position = match.end()


def compute_chat_digests(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and of the text in its loss spans.

    Both are derived solely from the output of `format_chats`. A turn is hashed as its role and text, each
    followed by a newline. SHA-256 cannot be parallelized, so the parts of a long conversation are streamed
    through a single task in order. Single-part conversations are processed without a shuffle.
    """
    long_df = (
        formatted.filter(F.col("parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    short_df = formatted.filter(F.col("parts") == 1)
    return map_rows(short_df, _digest_batches, _DIGEST_SCHEMA).unionByName(
        map_rows(long_df, _digest_batches, _DIGEST_SCHEMA)
    )


def _digest_batches(batches: Batches) -> Iterator[tuple]:
    for conv_id, parts in groupby(iter_rows(batches), itemgetter("conv_id")):
        turns_hash, loss_hash = sha256(), sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            formatted_chars += len(part["text"])
            for role, text in parse_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = CHATML.escaper.unescape(
                    part["text"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars
