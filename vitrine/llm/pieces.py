"""SentencePiece encoding with the n most likely segmentations of a text, and decoding.

The pieces that match a text form a lattice. A forward Viterbi pass gives the best score up to
every place; a backward A* search from the end uses those scores as its exact heuristic and so
meets the segmentations from most to least likely.

A model of likelihoods (unigram) comes with the pieces' log-probabilities, and its encoding of a text is the
most likely one. A model of merges (BPE) only numbers its pieces in the order in which they were
learnt, and joins neighbours in that order. ``fit_likelihoods`` gives its pieces log-probabilities from how often
that encoding uses them in a corpus.

No piece reaches over the
beginning of a run of spaces or over a line feed, and in most models none holds both letters
and other characters. So a text is a row of units with lattices of their own, and equal
units are searched once.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import slices
from vitrine.session import ship_package

MODEL_FILE = "piece_bpe_32k.model"
_UNIT = re.compile(r" *[^ \n]+|\n| +")
_LETTERS_APART = re.compile(r" *(?:[^\W\d_¹²³]+|(?:[\d_¹²³]|[^\w \n])+)|\n| +")
_BYTE_PENALTY = 10.0
_MOST_KEPT = 2_000_000
_MOST_COUNTED = 500_000


class Pieces:
    """The pieces of a SentencePiece model with byte fallback, as plain values that can be sent to tasks.

    ``texts`` has the id and log-probability of each piece. ``merges`` tells a model of merges from one of
    likelihoods and has the score of each piece there, higher for those learnt earlier.
    """

    def __init__(self, texts: dict[str, tuple[int, float]], bytes_: list[int], merges: dict[str, float] | None = None):
        self.texts, self.bytes, self.merges = texts, bytes_, merges
        self.characters = {text for text in texts if len(text) == 1}
        self.unit = _LETTERS_APART if all(map(_LETTERS_APART.fullmatch, texts)) else _UNIT
        self.matches = ahocorasick.Automaton()
        for text, (i, score) in texts.items():
            self.matches.add_word(text, (len(text), score, (i,)))
        self.matches.make_automaton()
        self.byte_score = min((score for _, score in texts.values()), default=0.0) - _BYTE_PENALTY

    @classmethod
    def load(cls, path: str | None = None) -> Pieces:
        """Read a model file; by default the one in the folder that TOKENIZER_DIR names.

        All pieces of a model of merges are equally likely until ``fit_likelihoods`` has counted them.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        texts, bytes_ = {}, [0] * 256
        for i in range(len(model)):
            if model.is_byte(i):
                bytes_[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[model.id_to_piece(i).replace("▁", " ")] = (i, model.get_score(i))
        if not all(score.is_integer() for _, score in texts.values()):
            return cls(texts, bytes_)
        merges = {text: score for text, (_, score) in texts.items()}
        return cls(texts, bytes_, merges).counted({})

    def counted(self, counts: dict[int, int]) -> Pieces:
        """The same pieces with log-probabilities from how often each id occurs; every piece counts once more than it does."""
        total = math.log(sum(counts.get(i, 0) + 1 for i, _ in self.texts.values()) or 1)
        texts = {text: (i, math.log(counts.get(i, 0) + 1) - total) for text, (i, _) in self.texts.items()}
        return Pieces(texts, self.bytes, self.merges)

    @property
    def values(self) -> tuple[dict[str, tuple[int, float]], list[int], dict[str, float] | None]:
        """What the constructor takes."""
        return self.texts, self.bytes, self.merges

    def merged(self, unit: str) -> list[int]:
        """Ids of a unit when neighbours are joined in the order of merges."""
        end, before = list(range(1, len(unit) + 1)), list(range(-1, len(unit)))
        queue: list[tuple[float, int, int, int]] = []

        def offer(start: int, middle: int) -> None:
            score = self.merges.get(unit[start:end[middle]])
            if score is not None:
                heapq.heappush(queue, (-score, start, middle, end[middle]))

        for middle in range(1, len(unit)):
            offer(middle - 1, middle)
        while queue:
            _, start, middle, stop = heapq.heappop(queue)
            if end[start] != middle or end[middle] != stop:
                continue
            end[start], end[middle], before[stop] = stop, 0, start
            if start:
                offer(before[start], start)
            if stop < len(unit):
                offer(start, stop)
        ids: list[int] = []
        start = 0
        while start < len(unit):
            text = unit[start:end[start]]
            ids += self.texts[text][:1] if text in self.texts else [self.bytes[b] for b in text.encode("utf-8", "surrogatepass")]
            start = end[start]
        return ids

    def _arcs(self, unit: str) -> list[tuple[int, tuple[int, float, tuple[int, ...]]]]:
        """The lattice of a unit by last character: length, score and ids of each piece; bytes where none fits."""
        matches = list(self.matches.iter(unit)) if self.texts else []
        if not self.characters.issuperset(unit):
            for last, character in enumerate(unit):
                if character not in self.characters:
                    ids = tuple(self.bytes[b] for b in character.encode("utf-8", "surrogatepass"))
                    matches.append((last, (1, self.byte_score * len(ids), ids)))
            matches.sort(key=itemgetter(0))
        return matches

    def best(self, unit: str) -> tuple[tuple[int, ...], float, float]:
        """Ids and score of the best segmentation of a unit, and how much lower the second best scores.

        The second best leaves the best one at a single place, by the next best way to get there.
        """
        first = [0.0] + [-math.inf] * len(unit)
        second = [-math.inf] * len(first)
        came: list[tuple[int, tuple[int, ...]]] = [(0, ())] * len(first)
        for last, (size, score, ids) in self._arcs(unit):
            end = last + 1
            total = first[end - size] + score
            if total > first[end]:
                second[end] = first[end]
                first[end] = total
                came[end] = end - size, ids
            elif total > second[end]:
                second[end] = total
        end, path, loss = len(unit), (), math.inf
        while end:
            if first[end] - second[end] < loss:
                loss = first[end] - second[end]
            end, ids = came[end]
            path = ids + path
        return path, first[-1], loss

    def n_best(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of a unit: score and piece ids, best first.

        Of the arcs into a place, the search takes the best and queues only the next one, with
        the score of the best whole segmentation that uses it.
        """
        best = [0.0] + [-math.inf] * len(unit)
        arcs: list[list[tuple[float, int, float, tuple[int, ...]]]] = [[] for _ in best]
        for last, (size, score, ids) in self._arcs(unit):
            start = last + 1 - size
            total = best[start] + score
            arcs[last + 1].append((-total, start, score, ids))
            if total > best[last + 1]:
                best[last + 1] = total
        found: list[tuple[float, tuple[int, ...]]] = []
        queued = 0
        queue: list[tuple[float, int, int, int, float, tuple]] = [(0.0, queued, len(unit), 0, 0.0, ())]
        while queue and len(found) < n:
            _, _, end, rank, behind, path = heapq.heappop(queue)
            while end:
                ways = arcs[end]
                if len(ways) > 1 and not rank:
                    ways.sort()
                if rank + 1 < len(ways):
                    queued += 1
                    heapq.heappush(queue, (ways[rank + 1][0] - behind, queued, end, rank + 1, behind, path))
                _, end, score, own = ways[rank]
                behind += score
                path = (own, path)
                rank = 0
            ids: list[int] = []
            while path:
                own, path = path
                ids += own
            found.append((behind, tuple(ids)))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text of a row of piece ids."""
        if not hasattr(self, "_spelled"):
            self._spelled = {i: t.encode() for t, (i, _) in self.texts.items()} | {i: bytes([b]) for b, i in enumerate(self.bytes)}
        return b"".join(map(self._spelled.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


class _Rows:
    """Rows of ids in one flat array."""

    def __init__(self):
        self.ids, self.ends = array("i"), array("q", [0])

    def append(self, ids: Iterable[int]) -> None:
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def take(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered rows one after the other, and where each row begins, and the last one's end."""
        ids, ends = np.array(self.ids), np.array(self.ends)
        size = ends[number + 1] - ends[number]
        bounds = np.concatenate([[0], np.cumsum(size)])
        return ids[np.arange(bounds[-1]) + np.repeat(ends[number] - bounds[:-1], size)], bounds


class _Units(dict):
    """Numbers of units, with the model's own and the most likely segmentation of each, found when first met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.likeliest = _Rows()
        self.own = _Rows() if self.pieces.merges else self.likeliest
        self.scores, self.losses = array("d"), array("d")

    def __missing__(self, unit: str) -> int:
        ids, score, loss = self.pieces.best(unit)
        self.likeliest.append(ids)
        if self.pieces.merges:
            self.own.append(self.pieces.merged(unit))
        self.scores.append(score)
        self.losses.append(loss)
        number = self[unit] = len(self)
        return number


def _alternatives(units: list[str], loss: np.ndarray, bounds: np.ndarray, total: float, pieces: Pieces, n: int) -> list[dict]:
    """The second to n-th best segmentation of a text: score, and what they change in the best one.

    ``loss`` tells how much each unit's second best segmentation scores below its best, and ``bounds``
    where each unit's pieces begin, and the last one's end. Each change replaces the pieces from a
    first to before a last place. Only the n - 1 units with the least loss can change; their n best
    segmentations are searched, and choices among them are tried from best to worst.
    """
    places = sorted(np.argsort(loss, kind="stable")[:n - 1].tolist())
    places = [u for u in places if np.isfinite(loss[u])]
    ways = [pieces.n_best(units[u], n) for u in places]
    queue, seen, found = [(0.0, (0,) * len(places))], set(), []
    while queue and len(found) < n:
        lost, choice = heapq.heappop(queue)
        if choice in seen:
            continue
        seen.add(choice)
        found.append((lost, choice))
        for k, own in enumerate(ways):
            if choice[k] + 1 < len(own):
                step = own[choice[k]][0] - own[choice[k] + 1][0]
                heapq.heappush(queue, (lost + step, (*choice[:k], choice[k] + 1, *choice[k + 1:])))
    return [{"score": total - lost, "changes": [
        {"first": int(bounds[u] - bounds[0]), "last": int(bounds[u + 1] - bounds[0]), "pieces": own[c][1]}
        for u, own, c in zip(places, ways, choice) if c]} for lost, choice in found[1:]]


def _encoded(texts: list[str | None], known: _Units, n: int) -> tuple[pa.Array, pa.Array, pa.Array, list[list[dict]]]:
    """Each text's own pieces, its likeliest ones, their score and the alternatives."""
    pieces = known.pieces
    units = [pieces.unit.findall(" " + text) if text else [] for text in texts]
    first = np.cumsum([0, *map(len, units)])
    number = np.fromiter(map(known.__getitem__, chain.from_iterable(units)), np.int64, first[-1])
    scores, loss = np.array(known.scores)[number], np.array(known.losses)[number]
    total = np.bincount(np.repeat(np.arange(len(texts)), np.diff(first)), scores, len(texts))
    likeliest, bounds = known.likeliest.take(number)
    own, own_bounds = known.own.take(number)
    others = [_alternatives(u, loss[a:b], bounds[a:b + 1], t, pieces, n) if u else []
              for u, a, b, t in zip(units, first[:-1].tolist(), first[1:].tolist(), total.tolist())]
    listed = lambda ids, ends: pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(ids, pa.int32()))
    return listed(own, own_bounds), listed(likeliest, bounds), pa.array(total), others


_CHANGE = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("pieces", pa.list_(pa.int32()))])
_ALTERNATIVE = pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))])
SCHEMA = ("doc_id long, pieces array<int>, likeliest array<int>, score double, "
          "alternatives array<struct<score: double, changes: array<struct<first: int, last: int, pieces: array<int>>>>>, restored boolean")


def fit_likelihoods(documents: DataFrame, pieces: Pieces) -> Pieces:
    """Give the pieces of a model of merges log-probabilities from its encoding of all documents.

    Reads ``text``. Each task returns one count per piece, so only as many numbers as the model has
    pieces reach the driver. Without texts all pieces are equally likely. A model of likelihoods stays as it is.
    """
    if not pieces.merges:
        return pieces
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(pieces.values)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pieces(*shared.value)
        units: Counter[str] = Counter()
        found: Counter[int] = Counter()

        def encode_units() -> None:
            for unit, times in units.items():
                for i in own.merged(unit):
                    found[i] += times
            units.clear()

        for batch in batches:
            for part in slices(batch, most_bytes=2 << 20):
                for text in filter(None, part.column("text").to_pylist()):
                    units.update(own.unit.findall(" " + text))
                if len(units) > _MOST_COUNTED:
                    encode_units()
        encode_units()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["piece", "n"])

    counts = documents.select("text").mapInArrow(count, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return pieces.counted({row.piece: row.n for row in counts.collect()})


def encode_texts(documents: DataFrame, pieces: Pieces, n_best: int = 3) -> DataFrame:
    """Encode each text and name its ``n_best`` most likely segmentations.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, the model's own
    ``pieces``, the ``likeliest`` segmentation with its ``score`` (the same one unless the model is one of merges),
    ``alternatives`` (second to ``n_best``-th most likely, each as changes to ``likeliest``), and
    ``restored``: whether decoding ``pieces`` gives the text back. A text's own
    "▁" is written in bytes, as its piece would be read as a space. A null or empty text has
    no pieces and score 0. An empty table gives no rows; repeated rows are encoded alike.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(pieces.values)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pieces(*shared.value)
        known = _Units(own)
        for batch in batches:
            for part in slices(batch, most_bytes=2 << 20):
                if len(known.likeliest.ids) > _MOST_KEPT:
                    known.forget()
                texts = part.column("text").to_pylist()
                ids, likeliest, scores, others = _encoded(texts, known, n_best)
                restored = [own.decode(row.values.to_numpy().tolist()) == (text or "") for text, row in zip(texts, ids)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), ids, likeliest, scores, pa.array(others, pa.list_(_ALTERNATIVE)), pa.array(restored, pa.bool_()),
                ], ["doc_id", "pieces", "likeliest", "score", "alternatives", "restored"])

    return documents.select("doc_id", "text").mapInArrow(encode, SCHEMA)


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents (``doc_id``, ``pieces``); null pieces give an empty text."""
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces.values)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pieces(*shared.value)
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")
