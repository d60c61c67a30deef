"""Pack tokenized documents into training sequences of a fixed length.

Pieces are dealt into groups of bounded size. Each group fills its sequences
best fit first and then improves them by local search: pieces move between
underfull sequences, or are exchanged one for one and two for one, as long as
the sum of squared fills rises, until the emptiest sequences are empty. What is
left in the emptiest sequence of every group is packed again with the others'.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero.llm.bpe import encoded, worker_codec
from tendero.session import materialize

# Pieces that one task packs together.
PIECES_PER_GROUP = 20_000
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut_pieces(text: Column, rules: Broadcast, capacity: int, separator: int = 0) -> Column:
    """The pieces of a document's token ids, ended by a separator: only a
    document longer than ``capacity`` has more than one. A null text is empty
    and gives the separator alone."""

    @F.pandas_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with worker_codec(rules) as codec:
            for texts in batches:
                out = []
                for ids in encoded(codec, texts):
                    ids = np.append(ids, separator).astype("<u4")
                    out.append([{"piece": n, "start": at, "length": min(capacity, len(ids) - at),
                                 "ids_crc32": zlib.crc32(ids[at:at + capacity].tobytes())}
                                for n, at in enumerate(range(0, len(ids), capacity))])
                yield pd.Series(out, dtype=object)

    return cut(text)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of places in ``lengths``: longest pieces first, each
    into the sequence with the least room that still holds it."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if some sequence has room for r more tokens
    bins: list[list[int]] = []
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        fits = open_rooms >> lengths[k]
        if fits:
            room = lengths[k] + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                open_rooms &= ~(1 << room)
            bins[b].append(k)
        else:
            room, b = capacity, len(bins)
            bins.append([k])
        room -= lengths[k]
        by_room[room].append(b)
        open_rooms |= 1 << room
    return bins


class Exchanges:
    """What underfull sequences would give back for a longer piece, found by the
    length of that piece: nothing, one piece or two.

    An offer stands under its reach, the longest piece that then fits, and under
    the sequence's room. Offers of a sequence that has changed since are dropped
    when they are met."""

    def __init__(self, lengths: list[int], capacity: int) -> None:
        self.lengths = lengths
        self.by_reach: list[dict[int, list[tuple[int, int, tuple[int, ...]]]]] = [{} for _ in range(capacity + 1)]
        self.reaches = 0  # bit r is set if an offer may stand under reach r
        self.version: dict[int, int] = {}

    def withdraw(self, sequence: int) -> None:
        self.version[sequence] = self.version.get(sequence, 0) + 1

    def offer(self, sequence: int, pieces: list[int], room: int) -> None:
        self.withdraw(sequence)
        if not room:
            return
        alike: dict[int, list[int]] = {}
        for k in pieces:
            alike.setdefault(self.lengths[k], []).append(k)
        # Of pieces with equal lengths, any will do.
        some = [k for same in alike.values() for k in same[:2]]
        returns = {0: ()} | {self.lengths[a] + self.lengths[b]: (a, b) for n, a in enumerate(some) for b in some[n + 1:]}
        returns |= {self.lengths[a]: (a,) for a in some}
        for back, members in returns.items():
            self.by_reach[room + back].setdefault(room, []).append((self.version[sequence], sequence, members))
            self.reaches |= 1 << (room + back)

    def find(self, length: int, widest: int) -> tuple[int, int, int, tuple[int, ...]] | None:
        """The offer that leaves a sequence fullest in exchange for a piece, and of
        equals the one that gains most: minus the room left, the gain, the sequence
        and what it gives back. No sequence has more room than ``widest``."""
        reach, later = length, self.reaches >> length
        while later:
            ahead = (later & -later).bit_length() - 1
            reach, later = reach + ahead, (later >> ahead) - 1
            left = reach - length
            if left >= widest:
                return None
            rooms = self.by_reach[reach]
            while rooms and (room := max(rooms)) > left:
                offers = rooms[room]
                while offers and self.version[offers[-1][1]] != offers[-1][0]:
                    offers.pop()
                if offers:
                    return -left, room - left, offers[-1][1], offers[-1][2]
                del rooms[room]
            if not rooms:
                self.reaches &= ~(1 << reach)
        return None


def _search(bins: list[list[int]], lengths: list[int], capacity: int, fewest: int) -> tuple[list[list[int]], bool]:
    """Take every sequence once, the emptiest first, and exchange its pieces until
    it is empty or no exchange is left. Also says whether any was made."""
    fill = [sum(lengths[k] for k in b) for b in bins]
    exchanges = Exchanges(lengths, capacity)
    for b, pieces in enumerate(bins):
        exchanges.offer(b, pieces, capacity - fill[b])
    emptiest = [(f, b) for b, f in enumerate(fill) if f < capacity]
    heapify(emptiest)
    used, raised = len(bins), False
    while emptiest and used > fewest:
        was, source = heappop(emptiest)
        if was != fill[source] or was == capacity:
            continue  # filled further since
        exchanges.withdraw(source)
        while bins[source]:
            pieces = {lengths[k]: k for k in bins[source]}.values()
            found = [(*offer, k) for k in pieces if (offer := exchanges.find(lengths[k], capacity - fill[source]))]
            if not found:
                break
            _, gain, target, back, k = max(found)
            bins[source] = [x for x in bins[source] if x != k] + list(back)
            bins[target] = [x for x in bins[target] if x not in back] + [k]
            fill[source] -= gain
            fill[target] += gain
            exchanges.offer(target, bins[target], capacity - fill[target])
            heappush(emptiest, (fill[target], target))
            raised = True
        used -= not bins[source]
    return [b for b in bins if b], raised


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty the emptiest sequences into the room of the others.

    Every exchange makes a fuller sequence fuller and an emptier one emptier,
    so the sum of squared fills rises and the search ends: when no exchange
    raises it any more, or when no packing could have fewer sequences, as their
    tokens or the pieces longer than half a sequence show."""
    fewest = max(-(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths))
    raised = True
    while raised and len(bins) > fewest:
        bins, raised = _search(bins, lengths, capacity, fewest)
    return bins


def pack_group(pieces: pd.DataFrame, capacity: int, number: int) -> pd.DataFrame:
    """Sequence and offset of each piece of one group, and whether its sequence
    is the group's emptiest one."""
    lengths = pieces["length"].tolist()
    bins = improve(best_fit(lengths, capacity), lengths, capacity)
    fills = [sum(lengths[k] for k in b) for b in bins]
    emptiest = fills.index(min(fills))
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for n, members in enumerate(bins):
        at = 0
        for k in members:
            sequence[k], offset[k] = (number << 24) + n, at
            at += lengths[k]
    return pieces.assign(sequence_id=sequence, offset=offset,
                         emptiest=(sequence == (number << 24) + emptiest) & (fills[emptiest] < capacity))


def _packer(capacity: int, base: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pack_group(group.drop(columns="part"), capacity, base + int(group["part"].iloc[0]))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and an offset.

    ``pieces`` has doc_id, piece, start, length and ids_crc32; no length may be
    over ``capacity``. Offsets of a sequence have no gaps. No pieces give no
    rows. Repeated rows are packed as pieces of their own."""
    parts, left, passed = [], materialize(pieces, "pieces"), 0
    while True:
        rows = left.count()
        groups = max(1, -(-rows // PIECES_PER_GROUP))
        # Rows are dealt by their place in the stored table, so repeated rows and missing ids make no group larger.
        packed = (left.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(passed)), F.lit(groups)))
                  .groupBy("part").applyInPandas(_packer(capacity, passed << 32), PACKED + ", emptiest boolean"))
        if groups == 1:
            parts.append(packed.drop("emptiest"))
            break
        packed = materialize(packed, "packed")
        parts.append(packed.where(~F.col("emptiest")).drop("emptiest"))
        left = packed.where("emptiest").select(*left.columns)
        passed += 1
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def pack_documents(docs: DataFrame, rules: Broadcast, capacity: int = 2048) -> DataFrame:
    """Pack whole documents (doc_id, text) into sequences of ``capacity``
    tokens: one row per piece."""
    pieces = (docs.select("doc_id", F.explode(cut_pieces(F.col("text"), rules, capacity)).alias("p"))
              .select(F.col("doc_id").cast("long").alias("doc_id"), "p.*"))
    return pack_pieces(pieces, capacity)
