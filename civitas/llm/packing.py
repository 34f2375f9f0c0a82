"""Packing documents into training sequences by dynamic programming over cut points.

Documents keep their order. Each task joins the tokens of its documents to one stream and cuts the
stream into windows. A cut costs nothing between documents, little between sentences and more inside
a sentence; a window also costs its padding. The cheapest set of cuts up to each point follows from
the cheapest one up to an earlier point at most one window back. A monotone queue keeps the best
such points, so each cut point is handled once."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.bpe import Encoder
from civitas.llm.corpus import documents, texts, tokenizer_json

WINDOW = 1024
#: Cost of a cut, in tokens of padding that it may save.
SENTENCE_CUT, INNER_CUT = 2.0, 6.0
#: A cut inside a sentence may come after each so many tokens of its document.
INNER_STEP = 16
#: Tokens that are cut up together; the last window of a stretch is carried on to the next.
STRETCH = 1_000_000
PIECES = "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def cheapest_cuts(points: list[int], costs: list[float], window: int) -> list[int]:
    """The cuts, out of increasing ``points``, of the cheapest windows from 0 to the last point.

    Neighbouring points may be at most ``window`` apart. The cost of a set of windows is their
    padding to ``window`` tokens plus the ``costs`` of the cuts."""
    best, previous = [0.0], [0]
    points, costs = [0, *points], [0.0, *costs]
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for n in range(1, len(points)):
        point = points[n]
        while points[queue[0][1]] < point - window:
            queue.popleft()
        key, start = queue[0]
        cost = key + window - point + costs[n]
        best.append(cost)
        previous.append(start)
        key = cost + point
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, n))
    cuts, n = [], len(points) - 1
    while n:
        cuts.append(points[n])
        n = previous[n]
    return cuts[::-1]


class Stream:
    """The tokens of a task's documents that are not yet cut into sequences."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_id: int):
        self.window, self.ends_sentence, self.next_id = window, ends_sentence, first_id
        self.docs: list[list] = []  # doc_id, ids still to pack, how many are packed already
        self.size = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.docs.append([doc_id, ids, 0, len(ids)])
        self.size += len(ids)

    def cut_points(self) -> tuple[np.ndarray, np.ndarray]:
        """All places where the stream may be cut, and what each cut costs."""
        costs, at = np.full(self.size + 1, np.inf), 0
        for _, ids, packed, _ in self.docs:
            own = costs[at + 1 : at + len(ids) + 1]
            own[(-packed - 1) % INNER_STEP :: INNER_STEP] = INNER_CUT
            own[self.ends_sentence[ids]] = SENTENCE_CUT
            own[-1] = 0.0
            at += len(ids)
        points = np.flatnonzero(costs < np.inf)
        return points, costs[points]

    def pack(self, last: bool) -> pd.DataFrame:
        """Cut the stream; unless it is the ``last`` time, keep the last window for later."""
        points, costs = self.cut_points()
        cuts = cheapest_cuts(points.tolist(), costs.tolist(), self.window)
        rows, at, offset, cut = [], 0, 0, 0
        stop = len(cuts) if last else len(cuts) - 1
        while cut < stop:
            doc = self.docs[at]
            doc_id, ids, packed, total = doc
            room = cuts[cut] - (cuts[cut - 1] if cut else 0) - offset
            piece = ids[:room]
            rows.append((doc_id, packed, len(piece), piece.tobytes(), total, self.next_id, offset))
            offset += len(piece)
            doc[1], doc[2] = ids[room:], packed + len(piece)
            at += not len(doc[1])
            if len(piece) == room:
                cut, offset, self.next_id = cut + 1, 0, self.next_id + 1
        del self.docs[:at]
        self.size = sum(len(doc[1]) for doc in self.docs)
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])


def pack(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``window`` tokens.

    Each document ends with ``end_id``, so an empty or null text is that one token; repeated rows
    are packed each on its own; other columns are ignored. ``token_ids`` holds unsigned 32-bit
    little-endian numbers. Only the last sequence of each task's stream can be short for lack of
    tokens. ``tokenizer`` is the content of a byte-level BPE definition."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(definition.value)
        ends = np.zeros(max(encoder.tokenizer.get_vocab().values()) + 1, bool)
        ends[[n for t, n in encoder.vocabulary.items() if t[-1] in ".!?Ċ"]] = True  # Ċ stands for a line break
        stream = Stream(window, ends, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text):
                stream.add(doc_id, np.append(np.frombuffer(encoder.encode(text), "<u4"), np.uint32(end_id)))
                if stream.size >= STRETCH:
                    yield stream.pack(last=False)
        if stream.size:
            yield stream.pack(last=True)

    return texts(docs).mapInPandas(run, PIECES)


def packing_job(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its ids."""
    return with_checksums(pack(documents(spark, base), tokenizer_json(tokenizers)))


def with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
