"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search runs over the text's characters.  At each place it keeps one
surviving path, the last piece of which must be a valid neighbour of the piece
before it: a pair is valid if merging its letters in the vocabulary's order
gives that pair back.  That makes the ids those of the vocabulary's own
byte-pair encoding.  Back pointers reach no further than the longest piece, so
once the paths of that many last places meet on a boundary, everything before
it is final and leaves the window.
"""

from __future__ import annotations

import re
from array import array
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

#: Words whose ids a task remembers, and pairs of pieces.
REMEMBERED, PAIRS = 300_000, 400_000


class Pieces:
    """A byte-pair vocabulary; ``table`` has the bytes of each id, ``scores`` the merge order of the pieces of letters.

    A space stands for itself, a text begins with one more space, and a
    character without a piece becomes its UTF-8 bytes.  So every text comes
    back exactly.
    """

    def __init__(self, table: list[bytes], scores: dict[str, tuple[int, float]], bytes_at: int):
        self.table, self.scores, self.bytes_at = table, scores, bytes_at
        self.longest = max(map(len, scores))
        self.texts = {i: p for p, (i, _) in scores.items()}
        self.search = ahocorasick.Automaton()
        for piece, (i, _) in scores.items():
            self.search.add_word(piece, (len(piece), i))
        self.search.make_automaton()
        # No piece crosses these gaps, so words can be encoded one by one.
        if any(" " in p.lstrip(" ") or "\n" in p for p in scores):
            raise ValueError("pieces that cross words are not supported")
        self.words = re.compile(r" *[^ \n]+| +|\n")
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Reads a model file of the kind "BPE with byte fallback" on the machine that calls; tasks get the vocabulary."""
        m = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(m.get_piece_size())
        first = next(i for i in ids if m.is_byte(i))
        special = lambda i: m.is_control(i) or m.is_unknown(i) or m.is_unused(i)
        plain = {i: m.id_to_piece(i).replace("▁", " ") for i in ids if not special(i) and not m.is_byte(i)}
        table = [bytes([i - first]) if m.is_byte(i) else plain.get(i, "").encode() for i in ids]
        return cls(table, {p: (i, m.get_score(i)) for i, p in plain.items()}, first)

    def __reduce__(self):
        return Pieces, (self.table, self.scores, self.bytes_at)

    def merged(self, text: str) -> list[str]:
        """Merges neighbours, best score first, leftmost of equals; for short texts."""
        parts, never = list(text), (0, -np.inf)
        score = lambda i: self.scores.get(parts[i] + parts[i + 1], never)[1]
        best = [score(i) for i in range(len(parts) - 1)]
        while best and (top := max(best)) > never[1]:
            i = best.index(top)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del best[i]
            if i:
                best[i - 1] = score(i - 1)
            if i < len(best):
                best[i] = score(i)
        return parts

    def valid(self, a: int, b: int) -> bool:
        if len(self.pairs) > PAIRS:
            self.pairs.clear()
        x, y = self.texts[a], self.texts[b]
        self.pairs[a, b] = known = self.merged(x + y) == [x, y]
        return known

    def stream(self, text: str) -> list[int]:
        """Ids of a text of any length, with a window of a few times the longest piece."""
        out: list[int] = []
        back: dict[int, tuple[int, int]] = {}  # place: (where its last piece starts, the piece)
        base = done = 0
        known = self.pairs.get

        def commit(place: int) -> None:
            path = []
            while place > base:
                place, piece = back[place]
                path.append(piece)
            out.extend(reversed(path))

        for last, (size, piece) in chain(self.search.iter(text), [(len(text), (0, 0))]):
            if last < done:
                continue
            while done < last:  # a character without a piece stands alone, so all paths meet before it
                commit(done)
                out.extend(self.bytes_at + b for b in text[done].encode("utf-8", "surrogatepass"))
                done, back = done + 1, {}
                base = done
            start = last + 1 - size
            # Only a place that all paths must pass has no piece before it.
            if start < base or not size:
                continue
            if start in back:
                before = back[start][1]
                fits = known((before, piece))
                if not (self.valid(before, piece) if fits is None else fits):
                    continue
            done = last + 1
            back[done] = start, piece
            if done - base >= 4 * self.longest:
                places = set(range(done - self.longest + 1, done + 1))
                while len(places) > 1:
                    last = max(places)
                    places.remove(last)
                    places.add(back[last][0])
                meet = places.pop()
                if meet > base:
                    commit(meet)
                    back, base = {k: v for k, v in back.items() if k >= meet}, meet
        commit(done)
        return out

    def encode(self, text: str) -> bytearray:
        """The ids as 32-bit numbers, one after the other."""
        out = bytearray()
        for word in self.words.findall(f" {text}" if text else ""):
            ids = self.known.get(word)
            if ids is None:
                ids = array("i", self.stream(word)).tobytes()
                if len(self.known) > REMEMBERED:
                    self.known.clear()
                if len(word) <= 4 * self.longest:
                    self.known[word] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.table.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def encode(text: Column, pieces: Pieces) -> Column:
    """Ids of a whole text; null for null, none for an empty text."""

    def batch(texts: pa.Array) -> pa.Array:
        ids, starts = bytearray(), []
        for t in texts:
            starts.append(len(ids) // 4 if t.is_valid else None)
            ids += pieces.encode(t.as_py() or "")
        starts = pa.array([*starts, len(ids) // 4], pa.int32())
        return pa.ListArray.from_arrays(starts, pa.Array.from_buffers(pa.int32(), len(ids) // 4, [None, pa.py_buffer(ids)]))

    # So marked, the optimizer does not copy the search into every use of the ids.
    return F.arrow_udf(batch, ArrayType(IntegerType())).asNondeterministic()(text)


def decode(ids: Column, pieces: Pieces) -> Column:
    """The text that :func:`encode` gave these ids for."""

    def batch(rows: pa.Array) -> pa.Array:
        return pa.array([pieces.decode(r.values.to_numpy().tolist()) if r.is_valid else None for r in rows], pa.string())

    return F.arrow_udf(batch, StringType())(ids)
