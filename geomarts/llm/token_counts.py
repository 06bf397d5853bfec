"""Token counts of texts from a byte-pair tokenizer compiled into a finite-state transducer.

The transducer reads characters.  A transition carries by how much one more
character changes the number of tokens of the text so far, so the count is
right after every character and no token is ever produced.  A state holds what
the future depends on: how the tokenizer's split pattern goes on, and for each
place at which a longer token could still start, the last token before it and
the tokens counted since.  States and transitions are compiled from the file's
merge table when they are first reached.

A long text is read in chunks that may start anywhere.  What a chunk does to
any state before it is summed up by its open start, the tokens counted in
between and its open end.  Such maps compose associatively, so the chunks of
one text are read by different tasks and combined in a tree afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 18
REMEMBERED_STATES = 150_000
# Unicode white space, which differs from Python's in the separators U+001C to U+001F.
_SPACE = "\t-\r \x85\xa0  -     　"
UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
# A text is split before merging: contractions, then runs of letters, of digits and of other signs, each with a
# blank before it, then white space, whose last character goes with what follows or stands alone.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def byte_symbols() -> list[str]:
    """The character that stands for each byte in merge tables: itself if visible, else the next free one from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class ChunkMap(NamedTuple):
    """What reading a chunk does: text before its first unit boundary, tokens counted, text after its last.

    Without a boundary inside, ``end`` is None and ``start`` is the whole chunk.
    """

    start: str
    count: int
    end: str | None


# A piece read so far, as the places at which a longer token could still start, the earliest first and the end of the
# piece last: the text since that place, the last token before it, and the tokens counted since.
Piece = tuple[tuple[str, str | None, int], ...]
EMPTY: Piece = (("", None, 0),)


class MergeTable:
    """The merges of a byte-level tokenizer, as rules on which tokens can follow each other."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.born: dict[str, float] = {symbol: -1 for symbol in byte_symbols()}
        self.parts: dict[str, tuple[str, str]] = {}
        for rank, (a, b) in enumerate(merges):
            if a + b in self.born or not max(self.born.get(a, inf), self.born.get(b, inf)) < rank:
                raise ValueError("every merge must join earlier tokens into a new one")
            self.born[a + b] = rank
            self.parts[a + b] = a, b
        self.starts = {token[:n] for token in self.born for n in range(1, len(token))}
        self.apart = lru_cache(maxsize=200_000)(self._apart)

    def _edge(self, token: str, side: int) -> list[str]:
        """The parts that lie at one side of a token while it is merged, the single byte first."""
        edge = [token]
        while edge[-1] in self.parts:
            edge.append(self.parts[edge[-1]][side])
        return edge[::-1]

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the border between two neighbouring tokens alone."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            grow_a = self.born[a[i + 1]] if i + 1 < len(a) else inf
            grow_b = self.born[b[j + 1]] if j + 1 < len(b) else inf
            across = self.rank.get((a[i], b[j]), inf)
            # Of equal merges the leftmost is made first.
            if across < grow_a and across <= grow_b and across < inf:
                return False
            if grow_a == grow_b == inf:
                return True
            if grow_a <= grow_b:
                i += 1
            else:
                j += 1

    def longer(self, piece: Piece, symbol: str) -> tuple[Piece, int]:
        """The piece with one more byte, and by how much that changes its number of tokens."""
        for text, before, since in piece:
            token = text + symbol
            if token in self.born and (before is None or self.apart(before, token)):
                break
        change = 1 - since
        going = [(text + symbol, before, n + change) for text, before, n in piece if text + symbol in self.starts]
        return (*going, ("", token, 0)), change


class State(dict):
    """A state of the transducer: maps a character to the next state and the change of the token count.

    ``kind`` names the run being read: "L" letters, "N" digits, "O" other signs, "S" white space, "" none.  ``mark``
    is the beginning of a possible contraction, or the last white space.  ``shorter`` is the change of the count
    when that last white space is taken back.
    """

    __slots__ = ("kind", "mark", "piece", "shorter", "compile")

    def __missing__(self, char: str) -> tuple[State, int]:
        self[char] = step = self.compile(self, char)
        return step


class CountingTransducer:
    """Counts the tokens of a text, one transition per character."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level BPE tokenizer files can be compiled")
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = MergeTable([(a, b) for a, b in merges])
        self.symbols = byte_symbols()
        self.letter, self.digit, self.space = regex.compile(r"\p{L}"), regex.compile(r"\p{N}"), re.compile(f"[{_SPACE}]")
        specials = [re.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self.specials = re.compile("|".join(specials)) if specials else None
        self.kind = lru_cache(maxsize=100_000)(self._kind)
        self.states: dict[tuple[str, str, Piece, int], State] = {}
        self.start = self._state("", "", EMPTY)

    def _state(self, kind: str, mark: str, piece: Piece, shorter: int = 0) -> State:
        """The one state with these properties; all are forgotten when there are too many."""
        key = kind, mark, piece, shorter
        found = self.states.get(key)
        if found is None:
            if len(self.states) >= REMEMBERED_STATES:
                for state in self.states.values():
                    state.clear()
                self.states = {}
            found = self.states[key] = State()
            found.kind, found.mark, found.piece, found.shorter, found.compile = *key, self._transition
        return found

    def _read(self, piece: Piece, text: str) -> tuple[Piece, int]:
        """A piece with more text, and the change of its number of tokens."""
        total = 0
        for byte in text.encode():
            piece, change = self.merges.longer(piece, self.symbols[byte])
            total += change
        return piece, total

    def _kind(self, char: str) -> str:
        return "S" if self.space.match(char) else "L" if self.letter.match(char) else "N" if self.digit.match(char) else "O"

    def _transition(self, state: State, char: str) -> tuple[State, int]:
        """Compiles the transition of one character."""
        kind = self.kind(char)
        if state.kind == "S" and kind != "S":
            # The last white space leaves its run: a blank joins the new run, anything else stands alone.
            if state.mark == " ":
                piece, change = self._read(EMPTY, " " + char)
                return self._state(kind, "", piece), state.shorter + change
            alone = self._read(EMPTY, state.mark)[1]
            following, change = self.start[char]
            return following, state.shorter + alone + change
        if state.mark.startswith("'"):
            read = state.mark + char
            if read in CONTRACTIONS:
                counted = sum(self._read(EMPTY, part)[1] for part in state.mark)
                return self.start, self._read(EMPTY, read)[1] - counted
            if any(c.startswith(read) for c in CONTRACTIONS):
                piece, change = self._read(EMPTY, char)
                return self._state(kind, read, piece), change
        goes_on = kind == state.kind
        piece, change = self._read(state.piece if goes_on else EMPTY, char)
        mark = char if kind == "S" else "'" if char == "'" and not goes_on else ""
        return self._state(kind, mark, piece, -change if kind == "S" else 0), change

    def count(self, text: str) -> int:
        """Tokens of a text that starts and ends at unit boundaries."""
        parts = self.specials.split(text) if self.specials else [text]
        total = len(parts) - 1
        for part in parts:
            state = self.start
            for char in part:
                state, change = state[char]
                total += change
        return total

    def chunk(self, text: str) -> ChunkMap:
        """The map of one chunk of a longer text."""
        first = _BOUNDARY.search(text)
        if not first:
            return ChunkMap(text, 0, None)
        tail = UNIT.findall(text[-4096:])[-1]
        if len(tail) >= 4096 or len(text) - len(tail) < first.start():
            tail = UNIT.findall(text)[-1]
        return ChunkMap(text[: first.start()], self.count(text[first.start() : len(text) - len(tail)]), tail)

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks read as one."""
        if left.end is None:
            joined = self.chunk(left.start + right.start)
        else:
            middle = self.chunk(left.end + right.start)
            joined = ChunkMap(
                left.start,
                left.count + middle.count + (0 if middle.end is None else self.count(middle.start)),
                middle.start if middle.end is None else middle.end,
            )
        if right.end is None:
            return joined
        open_end = joined.start if joined.end is None else joined.end
        if joined.end is None:
            return ChunkMap(open_end, right.count, right.end)
        return ChunkMap(joined.start, joined.count + self.count(open_end) + right.count, right.end)

    def total(self, maps: list[ChunkMap]) -> int:
        """Tokens of a text from the maps of its chunks in order, composed as a balanced tree."""
        while len(maps) > 1:
            pairs = [self.compose(left, right) for left, right in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(maps) - len(maps) % 2 :]
        whole = maps[0]
        return self.count(whole.start) + whole.count + (self.count(whole.end) if whole.end else 0)


@lru_cache(maxsize=1)
def transducer(path: str) -> CountingTransducer:
    """This worker's transducer for a tokenizer file."""
    return CountingTransducer(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document.

    Counts are those of the tokenizer itself, without begin or end tokens; special strings inside a
    text count as it reads them.  ``over_limit`` says whether there are more than ``limit`` tokens.  A
    null text is empty.  Texts longer than ``chunk_chars`` are read by several tasks.  Repeated rows and null ids
    each return a row; an empty table returns none; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    starts = F.sequence(F.lit(0), F.greatest((F.length("text") - 1) / F.lit(chunk_chars), F.lit(0)).cast("int"))
    chunks = F.when(F.length("text") <= chunk_chars, F.array("text")).otherwise(
        F.transform(starts, lambda k: F.substring(F.col("text"), k * chunk_chars + 1, F.lit(chunk_chars)))
    )
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    numbered = texts.select(
        "row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.posexplode(chunks).alias("chunk", "text")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        for batch in batches:
            maps = []
            for place, alone, text in zip(batch.column(3), batch.column(4), batch.column(5)):
                if alone.as_py():
                    maps.append(ChunkMap("", machine.count(text.as_py()), ""))
                else:
                    maps.append(machine.chunk(text.as_py()))
            start, count, end = zip(*maps) if maps else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(start, pa.string()), pa.array(count, pa.int64()), pa.array(end, pa.string())],
                names=["row", "doc_id", "n_bytes", "chunk", "start", "count", "end"],
            )

    mapped = numbered.select("row", "doc_id", "n_bytes", "chunk", (F.length("text") < chunk_chars).alias("alone"), "text")
    # A chunk shorter than the chunk size is either a whole text or the last chunk of a longer one.
    mapped = mapped.withColumn("alone", F.col("alone") & (F.col("chunk") == 0)).mapInArrow(
        read, "row long, doc_id long, n_bytes long, chunk int, start string, count long, end string"
    )

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        for batch in batches:
            totals = []
            for maps in batch.column(2).to_pylist():
                ordered = [ChunkMap(m["start"], m["count"], m["end"]) for m in maps]
                totals.append(machine.total(ordered))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    # One row per chunk of one text, so a list is as long as that text, not as the corpus.
    gathered = mapped.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"),
        F.array_sort(F.collect_list(F.struct("chunk", "start", "count", "end"))).alias("maps"),
    ).drop("row")
    return gathered.mapInArrow(combine, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
