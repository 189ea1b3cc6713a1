"""Finding which hashed items of a corpus occur in more than one block of documents.

Items (runs of words) are far more numerous than documents, so no row is made for a
single item. Every block sends each other party one sorted array of its distinct
hashes per hash range; the task that holds a range compares the arrays of all blocks
and answers with a number per item, in the order in which it came. The block computes
the same arrays again and reads the answers beside them.

A large corpus has too many blocks for each to write to every range. There, blocks write
to a few wide ranges, where relays gather the arrays of neighbouring blocks and write to
narrower ranges in turn; answers take the same way back. No party ever writes to more
than ``MOST_RANGES``, so rows grow with the corpus and not with its square.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevora.llm.tables import materialize

#: UTF-8 bytes of text that a task holds at a time.
BLOCK_BYTES = 10 << 20
#: Ranges that a block or relay writes to.
MOST_RANGES = 256


def block_count(documents: DataFrame) -> int:
    """Blocks of about ``BLOCK_BYTES``, and enough of them to keep every shuffle partition busy."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(total // BLOCK_BYTES + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def to_planes(hashes: np.ndarray, width: int) -> bytes:
    """Sorted hashes byte by byte, high bytes together, which compresses well."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].T.tobytes()


def from_planes(content: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(content, np.uint8).reshape(width, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, 8 - width:] = planes.T
    return whole.view(">u8").ravel().astype(np.uint64)


def numbers_to_planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers byte by byte; small ones leave runs of zeros, which compress to nothing."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def numbers_from_planes(content: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(content, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def with_recurrence(blocked: DataFrame, blocks: int, items: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], width: int,
                    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
                    finish: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``finish(documents, hashes, answers)`` to every block of ``blocked`` (column ``block``).

    ``items`` gives a block's distinct hashes in order, of ``width`` bytes, and a number for each.
    ``answer(hashes, numbers)`` gets those of one range from all blocks, equal hashes in block order,
    and returns a number for each.
    """
    levels = 1
    while MOST_RANGES ** levels < blocks:
        levels += 1
    fan = math.ceil(blocks ** (1 / levels))

    def write(hashes: np.ndarray, numbers: np.ndarray, sender: int, level: int) -> pa.Table:
        # Ranges are equal shares of the hash values, so they stay in order.
        part = ((hashes >> np.uint64(8 * width - 32)) * np.uint64(fan ** level)) >> np.uint64(32)
        parts, first = np.unique(part, return_index=True)
        return pa.table({"part": pa.array(parts.astype(np.int32)), "team": pa.array(np.full(len(parts), sender // fan, np.int32)),
                         "sender": pa.array(np.full(len(parts), sender, np.int32)),
                         "hashes": pa.array([to_planes(x, width) for x in np.split(hashes, first[1:])] if len(parts) else [], pa.binary()),
                         "numbers": pa.array([numbers_to_planes(x) for x in np.split(numbers, first[1:])] if len(parts) else [], pa.binary())})

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All hashes and numbers by sender, and where the next sender's begin."""
        hashes = [from_planes(x, width) for x in table.column("hashes").to_pylist()]
        numbers = np.concatenate([numbers_from_planes(x) for x in table.column("numbers").to_pylist()])
        return np.concatenate(hashes), numbers, np.cumsum([len(x) for x in hashes])[:-1]

    def reply(table: pa.Table, found: np.ndarray, ends: np.ndarray) -> pa.Table:
        return pa.table({"part": table.column("part"), "sender": table.column("sender"),
                         "answers": pa.array([numbers_to_planes(x) for x in np.split(found, ends)], pa.binary())})

    def send(table: pa.Table) -> pa.Table:
        return write(*items(table), table.column("block")[0].as_py(), 1)

    def relay(level: int) -> Callable[[pa.Table], pa.Table]:
        def pass_on(table: pa.Table) -> pa.Table:
            hashes, numbers, _ = read(table.sort_by("sender"))
            order = np.argsort(hashes, kind="stable")
            return write(hashes[order], numbers[order], table.column("team")[0].as_py(), level)
        return pass_on

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("sender")
        hashes, numbers, ends = read(table)
        return reply(table, answer(hashes, numbers), ends)

    def hand_back(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("sender")
        hashes, _, ends = read(table)
        found = np.zeros(len(hashes), np.uint32)
        found[np.argsort(hashes, kind="stable")] = in_order(answers)
        return reply(table, found, ends)

    def in_order(answers: pa.Table) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *map(numbers_from_planes, answers.sort_by("part").column("answers").to_pylist())])

    def receive(documents: pa.Table, answers: pa.Table) -> pa.Table:
        return finish(documents, items(documents)[0], in_order(answers)) if len(documents) else pa.table({})

    sent_schema, answer_schema = "part int, team int, sender int, hashes binary, numbers binary", "part int, sender int, answers binary"
    sent = [blocked.groupBy("block").applyInArrow(send, sent_schema)]
    for level in range(2, levels + 1):
        sent[-1] = materialize(sent[-1], "relayed")  # read on the way there and back
        sent.append(sent[-1].groupBy("part", "team").applyInArrow(relay(level), sent_schema))
    answers = sent.pop().groupBy("part").applyInArrow(compare, answer_schema)
    while sent:
        back = answers.select(F.expr(f"part div {fan}").cast("int").alias("wide"), F.col("sender").alias("team"), "part", "answers")
        answers = sent.pop().groupBy("part", "team").cogroup(back.groupBy("wide", "team")).applyInArrow(hand_back, answer_schema)
    return blocked.groupBy("block").cogroup(answers.groupBy("sender")).applyInArrow(receive, schema)
