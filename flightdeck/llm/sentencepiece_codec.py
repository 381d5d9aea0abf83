"""Encode and decode text with a merge-type SentencePiece vocabulary.

The encoder keeps an agenda of adjacent symbol pairs that form a piece and
merges the pair with the best score first, the leftmost among equals.  No piece
reaches from one word to the next, so each word is encoded once and remembered.
Every word that is new to a worker is also encoded by the ``sentencepiece``
library, and a difference stops the job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from flightdeck.llm.words import SLICE_BYTES, map_texts

SPACE = "▁"

# Words that a worker remembers, and their letters; when they are more, it keeps the quarter that it met most often.
REMEMBERED_WORDS, REMEMBERED_LETTERS = 200_000, 4_000_000

# Longer words are merged one at a time.
LONG_WORD = 256

# Words in the sense of a vocabulary: no piece reaches from one to the next.  The first that fits is used.
_WORDS = [re.compile(p) for p in (f"{SPACE}*[A-Za-z\u00c0-\u024f]+|{SPACE}*[^A-Za-z\u00c0-\u024f{SPACE}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")]

_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6


class Codec:
    """Encoder and decoder of one vocabulary, given as the bytes of a model file."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, types = proto.normalizer_spec, {p.type for p in proto.pieces}
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or _USER_DEFINED in types:
            raise ValueError("only merge-type vocabularies with byte pieces and none of the user's own are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError("only vocabularies that leave the text as it is are supported")
        normal = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.word = next(w for w in _WORDS if all(w.fullmatch(p) for p in normal))
        if any("\n" in p for p in normal):
            raise ValueError("a piece holds a line feed")
        self.library = SentencePieceProcessor(model_proto=model)

        # Symbols are pieces, and characters that are only parts of pieces.
        self.pieces = len(proto.pieces)
        self.loose = dict(enumerate(sorted({c for p in normal for c in p}.difference(normal)), self.pieces))
        symbols = normal | {char: i for i, char in self.loose.items()}
        self.by_char = -2 - np.arange(0x110000)
        for char in (c for c in symbols if len(c) == 1):
            self.by_char[ord(char)] = symbols[char]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        merges = sorted((symbols[p[:k]] << 32 | symbols[p[k:]], i, proto.pieces[i].score)
                        for p, i in normal.items() for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols)
        pairs, into, scores = zip(*merges)
        self.pairs, self.into, self.scores = np.array(pairs), np.array(into), np.array(scores)

        self.shown = [{_NORMAL: p.piece.replace(SPACE, " ").encode(), 2: " \u2047 ".encode()}.get(p.type, b"") for p in proto.pieces]
        for byte, i in self.bytes.items():
            self.shown[i] = bytes([byte])
        self.known: dict[str, int] = {}
        self.letters, self.uses = 0, np.empty(0, dtype=np.int64)
        self.ends, self.flat = np.zeros(1, dtype=np.int64), np.empty(0, dtype=np.int32)

    def _forget(self) -> None:
        """Keep only the words met most often."""
        words = list(self.known)
        often = np.argsort(-self.uses, kind="stable")[: REMEMBERED_WORDS // 4]
        letters = np.cumsum([len(words[i]) for i in often])
        often = often[letters <= REMEMBERED_LETTERS // 4]
        self.flat, ends = self._remembered(often)
        self.ends = np.concatenate(([0], ends))
        self.known = {words[i]: place for place, i in enumerate(often)}
        self.letters, self.uses = int(letters[len(often) - 1]) if len(often) else 0, self.uses[often] // 2

    def _remembered(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of remembered words in a row, and where each word's end."""
        length = self.ends[index + 1] - self.ends[index]
        stop = np.cumsum(length)
        return self.flat[np.repeat(self.ends[index] - stop + length, length) + np.arange(length.sum())], stop

    def _proposed(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and result of merging pairs of symbols; minus infinity where they form no piece."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        fits = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(fits, self.scores[at], -np.inf), self.into[at]

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has, spaces being SPACE.

        Each row holds the symbols of a word, and its agenda the scores of
        their adjacent pairs.  All words take their best merge at once.
        """
        length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        width = int(length.max()) + 1
        # A character that is in no piece is -2 and below, the rest of a row is -1.
        symbols = np.full((len(words), width), -1, dtype=np.int64)
        symbols[np.arange(width) < length[:, None]] = self.by_char[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        agenda, into = self._proposed(symbols[:, :-1], symbols[:, 1:])
        done = symbols.copy()
        rows, place = np.arange(len(words)), np.arange(width)
        while len(rows):
            best = agenda.argmax(1)
            go = agenda[np.arange(len(rows)), best] > -np.inf
            done[rows[~go]] = symbols[~go]
            rows, symbols, agenda, into, best = rows[go], symbols[go], agenda[go], into[go], best[go]
            each = np.arange(len(rows))
            symbols[each, best] = into[each, best]
            # What stands right of the merged pair moves one place to the left.
            shift = np.minimum(place + (place > best[:, None]), width - 1)
            symbols = np.take_along_axis(symbols, shift, 1)
            symbols[:, -1] = -1
            agenda, into = (np.take_along_axis(x, np.minimum(shift[:, :-1], width - 2), 1) for x in (agenda, into))
            agenda[:, -1] = -np.inf
            for at in (np.maximum(best - 1, 0), np.minimum(best, width - 2)):
                agenda[each, at], into[each, at] = self._proposed(symbols[each, at], symbols[each, at + 1])
        row, _ = np.nonzero(done != -1)
        return self._spelled(row, done[done != -1], len(words))

    @cached_property
    def _merges(self) -> dict[int, tuple[float, int]]:
        """For each pair of symbols that forms a piece: its score, negated, and the piece."""
        return dict(zip(self.pairs.tolist(), zip((-self.scores).tolist(), self.into.tolist())))

    def merge_long(self, word: str) -> tuple[np.ndarray, np.ndarray]:
        """Like ``merge`` for one word of any length: the agenda is a heap, and merged symbols are linked to their neighbours."""
        symbols = self.by_char[np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)].tolist()
        left, right, merges = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1)), self._merges

        def pair_at(i: int, j: int) -> tuple[float, int, int, int] | None:
            key = symbols[i] << 32 | symbols[j]
            return (merges[key][0], i, j, key) if symbols[i] >= 0 <= symbols[j] and key in merges else None

        agenda = [pair for i in range(len(symbols) - 1) if (pair := pair_at(i, i + 1))]
        heapify(agenda)
        while agenda:
            _, i, j, key = heappop(agenda)
            if right[i] != j or symbols[i] is None or symbols[i] << 32 | symbols[j] != key:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merges[key][1], None
            right[i] = after = right[j]
            if after < len(symbols):
                left[after] = i
                if pair := pair_at(i, after):
                    heappush(agenda, pair)
            if left[i] >= 0 and (pair := pair_at(left[i], i)):
                heappush(agenda, pair)
        ids = np.array([s for s in symbols if s is not None], dtype=np.int64)
        return self._spelled(np.zeros(len(ids), dtype=np.int64), ids, 1)

    def _spelled(self, row: np.ndarray, ids: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the symbols of all words, and how many each word has."""
        odd = np.flatnonzero((ids < 0) | (ids >= self.pieces))  # characters without a piece are spelled in bytes
        if len(odd):
            chars = {int(i): self.loose[i] if i >= 0 else chr(-2 - i) for i in np.unique(ids[odd])}
            spelled = {i: [self.bytes[b] for b in c.encode()] for i, c in chars.items()}
            parts = [spelled[i] for i in ids[odd].tolist()]
            times = np.ones(len(ids), dtype=np.int64)
            times[odd] = list(map(len, parts))
            at = np.repeat(np.isin(np.arange(len(ids)), odd), times)
            row, ids = np.repeat(row, times), np.repeat(ids, times)
            ids[at] = list(chain.from_iterable(parts))
        return ids.astype(np.int32), np.bincount(row, minlength=words)

    def _learn(self, words: list[str]) -> None:
        """Encode words, check them against the library and remember them."""
        words.sort(key=len)
        expected = self.library.encode(["\n" + w.replace(SPACE, " ") for w in words], num_threads=1)
        first, found = 0, []
        while first < len(words):  # rows of one block differ in length by a quarter at most
            if len(words[first]) > LONG_WORD:
                found.append(self.merge_long(words[first]))
                first += 1
                continue
            last = min(first + max(1, 200_000 // len(words[first])), len(words))
            while len(words[last - 1]) > 1.25 * len(words[first]) + 2:
                last = first + (last - first) // 2 or first + 1
            found.append(self.merge(words[first:last]))
            first = last
        ids, counts = (np.concatenate(x) for x in zip(*found))
        if ids.tolist() != [i for x in expected for i in x[2:]] or counts.tolist() != [len(x) - 2 for x in expected]:
            ends = np.cumsum(counts)
            wrong = next(w for w, x, a, b in zip(words, expected, ends - counts, ends) if ids[a:b].tolist() != x[2:])
            raise ValueError(f"the library encodes {wrong!r} in another way")
        self.letters += sum(map(len, words))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(counts)))
        self.flat = np.concatenate((self.flat, ids))
        self.uses = np.concatenate((self.uses, np.zeros(len(words), dtype=np.int64)))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has; no begin and end marks."""
        words = [self.word.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        every = list(chain.from_iterable(words))
        if len(self.known) > REMEMBERED_WORDS or self.letters > REMEMBERED_LETTERS:
            self._forget()
        if new := set(every).difference(self.known):
            self._learn(list(new))
        index = np.fromiter(map(self.known.__getitem__, every), dtype=np.int64, count=len(every))
        self.uses += np.bincount(index, minlength=len(self.uses))
        ids, stop = self._remembered(index)
        counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        return ids, np.diff(np.concatenate(([0], stop))[np.cumsum(counts)], prepend=0)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self.shown.__getitem__, ids))
        if ids and self.library.id_to_piece(ids[0]).startswith(SPACE):
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return self.library.decode(ids)


@lru_cache(maxsize=1)
def _codec(model: str) -> Codec:
    """One codec in each Python worker."""
    with open(SparkFiles.get(model), "rb") as file:
        return Codec(file.read())


def _ship(spark: SparkSession, model: str) -> str:
    """Copy the model file to every executor; return its name there."""
    spark.sparkContext.addFile(model)
    return model.rstrip("/").rpartition("/")[2]


def encode(documents: DataFrame, model: str, *, text: str = "text", keep: list[str] | None = None, decoded: bool = False) -> DataFrame:
    """The columns of ``keep`` (all by default) with ``ids``, the piece ids of the whole text.

    ``model`` is the path of a SentencePiece model file.  A NULL or empty text
    has no ids.  With ``decoded``, a column of that name holds the text that
    the ids decode to; one pass does both, with one codec for each task.
    Columns named as the new ones are replaced.
    """
    name = _ship(documents.sparkSession, model)

    def work(texts: pa.Array) -> list[pa.Array]:
        codec, ids, counts, back, held, size = _codec(name), [], [], [], [], 0
        for i, value in enumerate(texts):
            held.append(value.as_py() or "")
            size += len(held[-1])
            if size >= SLICE_BYTES or i + 1 == len(texts):
                found, each = codec.encode(held)
                ids.append(found)
                counts.append(each)
                if decoded:
                    ends = np.cumsum(each).tolist()
                    back.append(pa.array([codec.decode(found[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string()))
                held, size = [], 0
        ends = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
        return [lists, pa.concat_arrays(back)] if decoded else [lists]

    added = StructType.fromDDL("ids array<int>, decoded string" if decoded else "ids array<int>")
    return map_texts(documents, text, documents.columns if keep is None else keep, added, work)


def decode(encoded: DataFrame, model: str, *, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """The columns of ``keep`` (all by default) with ``decoded``, the text of the piece ids; NULL ids give an empty text."""
    name = _ship(encoded.sparkSession, model)
    keep = [c for c in (encoded.columns if keep is None else keep) if c != "decoded"]
    schema = StructType([encoded.schema[c] for c in keep] + [StructField("decoded", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(keep))
            texts = [_codec(name).decode(column[i].as_py() or []) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.fieldNames())

    rows = encoded.select(*[encoded[c] for c in keep], encoded[ids])
    return rows.toDF(*(f"c{i}" for i in range(len(keep) + 1))).mapInArrow(run, schema)
