"""Byte-level byte-pair encoding of whole texts and back, by recursive queries in each task.

A vocabulary in rank form lists tokens, as Base64, with their ids; of two neighbouring tokens whose
joined bytes are a token too, the pair with the smallest id is contracted first.  Each task loads
the vocabulary's merges into an in-memory DuckDB database and encodes the distinct words of its
texts there: a recursive query joins token-position rows with the merges and contracts the
leftmost pair of smallest id in every word, with the other occurrences of that pair that don't overlap it, until
no pair is left.  Decoding is an ordered aggregate over the same kind of rows.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallybook.llm.words import groups

# Contractions, letters, numbers, other signs and white space, as public byte-level vocabularies split them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded words that a task keeps, words that one query encodes, characters of a long text, its words taken at a time, and tokens decoded at a time.
KEPT_WORDS = 200_000
NEW_WORDS = 10_000
LONG_TEXT = 4_000_000
WORDS_AT_ONCE = 500_000
TOKENS_AT_ONCE = 1_000_000
# Bytes of a long word; it is cut where no token can lie across, and contracted by the second query.
LONG_WORD = 64

# Each row knows its following token, so that no step has to sort.
_CONTRACT = """
WITH RECURSIVE state(word, pos, next, token, following, step) AS (
  SELECT word, pos, lead(pos) OVER ordered, token, lead(token) OVER ordered, 0
  FROM letters WINDOW ordered AS (PARTITION BY word ORDER BY pos)
  UNION ALL (
    WITH least AS (
      SELECT word, min((merged, pos, next)) AS pair
      FROM state JOIN merges ON first = token AND second = following GROUP BY word
    ), contracted AS (
      SELECT word, pair[1] AS merged, pair[2] AS place, pair[3] AS gone, next AS onward, following AS beyond
      FROM least JOIN state USING (word) WHERE pos = pair[3]
    )
    SELECT word, pos, CASE WHEN pos = place THEN onward ELSE next END,
      CASE WHEN pos = place THEN merged ELSE token END,
      CASE WHEN pos = place THEN beyond WHEN next = place THEN merged ELSE following END, step + 1
    FROM state JOIN contracted USING (word) WHERE pos <> gone
  )
)
SELECT word, list(token ORDER BY pos)
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step) GROUP BY word
"""

_CONTRACT_LONG = """
WITH RECURSIVE state(word, pos, token) USING KEY (word, pos) AS (
  SELECT word, pos, token FROM letters
  UNION ALL (
    WITH neighbours AS (
      SELECT word, pos, token, lead(token) OVER (PARTITION BY word ORDER BY pos) AS following
      FROM state WHERE token IS NOT NULL
    ), pairs AS (
      SELECT word, pos, token, merged, min(merged) OVER (PARTITION BY word) AS least
      FROM neighbours LEFT JOIN merges ON first = token AND second = following
    ), hits AS (  -- a run is an unbroken row of overlapping hits, such as the pairs of "aaaa"
      SELECT word, pos, token, merged, coalesce(merged = least, false) AS hit,
        row_number() OVER (PARTITION BY word ORDER BY pos)
          - count(*) FILTER (merged = least) OVER (PARTITION BY word ORDER BY pos) AS run
      FROM pairs WHERE least IS NOT NULL
    ), chosen AS (
      SELECT word, pos, token, merged,
        hit AND row_number() OVER (PARTITION BY word, run, hit ORDER BY pos) % 2 = 1 AS joined
      FROM hits
    )
    SELECT word, pos, CASE WHEN joined THEN merged
      WHEN lag(joined) OVER (PARTITION BY word ORDER BY pos) THEN NULL ELSE token END
    FROM chosen
  )
)
SELECT word, list(token ORDER BY pos) FROM state WHERE token IS NOT NULL GROUP BY word
"""

_JOIN_TOKENS = """
SELECT text, unhex(string_agg(bytes, '' ORDER BY pos)), count(*) - count(bytes)
FROM tokens LEFT JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def encode_texts(docs: DataFrame, vocabulary: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every text: ``doc_id, token_ids`` with ids as little-endian unsigned 32-bit numbers.

    ``vocabulary`` is the path of a file of ranks, which this process reads and sends to the tasks.
    Each match of ``pattern`` is encoded by itself, and names of special tokens are ordinary text.
    A null or empty text has no ids.  Each row is handled by itself, so repeated rows and null ids stay as they
    are.  Memory follows the longest text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        split = regex.compile(pattern)
        for batch in batches:
            for part in groups(batch, "text"):
                ids = codec.encode(part.column("text").to_pylist(), split)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(encode, T.StructType([columns.schema["doc_id"], T.StructField("token_ids", T.BinaryType())]))


def decode_tokens(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to the rows of ``encode_texts``.

    Null ids give empty bytes; an id outside the vocabulary is an error.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(_read(vocabulary))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value)
        for batch in batches:
            for part in groups(batch, "token_ids"):
                texts = codec.decode(part.column("token_ids").to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class _Codec:
    """A vocabulary as tables of a DuckDB database, and the words that it has encoded lately."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        merges = [(ids[t[:k]], ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids]
        # Pairs of neighbouring bytes that some token holds: only there a word can grow together.
        self.joins = np.zeros(1 << 16, dtype=bool)
        for token in ids:
            self.joins[_byte_pairs(token)] = True
        self.db = duckdb.connect(config={"threads": 1})
        self._load("merges", np.array(merges, dtype=np.int32).reshape(-1, 3).T, ["first", "second", "merged"])
        vocabulary = pa.table({"token": pa.array(ids.values(), pa.int32()), "bytes": [t.hex() for t in ids]})
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary")
        del vocabulary
        self.encoded: dict[str, bytes] = {}

    def _load(self, name: str, columns: Iterable[np.ndarray], names: list[str]) -> None:
        given = pa.table(dict(zip(names, map(pa.array, columns))))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        del given

    def encode(self, texts: list[str | None], split: regex.Pattern) -> list[bytes]:
        out = [bytearray() for _ in texts]
        waiting: list[tuple[bytearray, list[str]]] = []
        for ids, text in zip(out, texts):
            for words in _words(text or "", split):
                waiting.append((ids, words))
                if len(words) == WORDS_AT_ONCE:
                    self._settle(waiting)
        self._settle(waiting)
        return [bytes(ids) for ids in out]

    def _settle(self, waiting: list[tuple[bytearray, list[str]]]) -> None:
        if len(self.encoded) > KEPT_WORDS:
            self.encoded.clear()
        new = sorted(set().union(*(words for _, words in waiting)) - self.encoded.keys())
        for at in range(0, len(new), NEW_WORDS):
            self._learn(new[at : at + NEW_WORDS])
        for ids, words in waiting:
            ids += b"".join(map(self.encoded.__getitem__, words))
        waiting.clear()

    def _learn(self, words: list[str]) -> None:
        """Encode new words, all in one recursive query."""
        cut = [self._cut(word.encode()) for word in words]
        pieces = sorted({piece for parts in cut for piece in parts}, key=len)
        short = bisect_right(pieces, LONG_WORD, key=len)
        ids = self._contract(_CONTRACT, pieces[:short]) | self._contract(_CONTRACT_LONG, pieces[short:])
        for word, parts in zip(words, cut):
            self.encoded[word] = b"".join(map(ids.__getitem__, parts))

    def _contract(self, query: str, pieces: list[bytes]) -> dict[bytes, bytes]:
        if not pieces:
            return {}
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        ends = np.cumsum(sizes)
        letters = self.byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        positions = np.arange(len(letters)) - np.repeat(ends - sizes, sizes)
        self._load("letters", [np.repeat(np.arange(len(pieces)), sizes), positions, letters], ["word", "pos", "token"])
        return {pieces[k]: np.array(tokens, dtype="<u4").tobytes() for k, tokens in self.db.execute(query).fetchall()}

    def _cut(self, word: bytes) -> list[bytes]:
        if len(word) <= LONG_WORD:
            return [word]
        ends = [*(np.flatnonzero(~self.joins[_byte_pairs(word)]) + 1), len(word)]
        return [word[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, encoded: list[bytes | None]) -> list[bytes]:
        ids = np.frombuffer(b"".join(e or b"" for e in encoded), dtype="<u4")
        text = np.repeat(np.arange(len(encoded)), [len(e or b"") // 4 for e in encoded])
        out = [[] for _ in encoded]
        for at in range(0, len(ids), TOKENS_AT_ONCE):
            part = slice(at, at + TOKENS_AT_ONCE)
            self._load("tokens", [text[part], np.arange(len(ids[part])), ids[part].astype(np.int64)], ["text", "pos", "token"])
            for row, decoded, unknown in self.db.execute(_JOIN_TOKENS).fetchall():
                if unknown:
                    raise ValueError(f"{unknown} token ids are not in the vocabulary")
                out[row].append(decoded)
        return [b"".join(parts) for parts in out]


def _words(text: str, split: regex.Pattern) -> Iterator[list[str]]:
    """The words of a text, those of a long one in several lists."""
    if len(text) <= LONG_TEXT:
        yield split.findall(text)
        return
    found = split.finditer(text)
    while words := [match.group() for match in islice(found, WORDS_AT_ONCE)]:
        yield words


def _byte_pairs(data: bytes) -> np.ndarray:
    values = np.frombuffer(data, dtype=np.uint8).astype(np.int64)
    return (values[:-1] << 8) + values[1:]


@lru_cache(maxsize=1)
def _codec(ranks: bytes) -> _Codec:
    return _Codec(ranks)
