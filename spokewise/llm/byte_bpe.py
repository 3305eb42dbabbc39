"""Byte-level BPE encoding and decoding of whole corpora."""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField

from spokewise.llm.common import Remembered, add_from_text
from spokewise.sources.tables import read_table

# How text is split before merging.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A lone space between these can't be told apart from its neighbours when cut there.
BROAD_SPACE = regex.compile(r"\s \s|^ \s|\s $|  ")

# Words up to this many bytes are merged by plain scans.
SHORT = 256
NONE = 1 << 32


class ByteEncoder:
    """Encodes texts by ranked merges over the bytes of their distinct words, and decodes ids.

    ``ranks`` is the text of a rank file: one base64 token and its rank per line.
    """

    def __init__(self, ranks: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.pieces = {rank: token for token, rank in self.ranks.items()}
        self.words, self.matches = Remembered(self._word, 800_000), Remembered(self._match)

    def _merge(self, word: bytes) -> list[int]:
        """Fold the bytes of one word: join the leftmost neighbours of lowest rank until no pair has one."""
        if word in self.ranks:
            return [self.ranks[word]]
        parts = [word[i : i + 1] for i in range(len(word))]
        return self._merge_short(parts) if len(parts) <= SHORT else self._merge_long(parts)

    def _merge_short(self, parts: list[bytes]) -> list[int]:
        rank = self.ranks.get
        pairs = [rank(a + b, NONE) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < NONE:
            i = pairs.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NONE)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NONE)
        return [self.ranks[p] for p in parts]

    def _merge_long(self, parts: list[bytes]) -> list[int]:
        """The same by a queue of pairs, whose time hardly grows faster than the word."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = self.ranks.get
        queue = [(r, i, 1, 1) for i in range(len(parts) - 1) if (r := rank(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if len(parts[i]) != left or j == len(parts) or len(parts[j]) != right:
                continue  # one of the two has been joined to another part since
            parts[i], parts[j], after[i] = parts[i] + parts[j], b"", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (r := rank(parts[a] + parts[b])) is not None:
                    heapq.heappush(queue, (r, a, len(parts[a]), len(parts[b])))
        return [self.ranks[p] for p in parts if p]

    def _match(self, match: str) -> bytes:
        return np.array(self._merge(match.encode()), dtype=np.uint32).tobytes()

    def _word(self, word: str) -> bytes:
        return b"".join(map(self.matches.__getitem__, PATTERN.findall(word)))

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text. Words are cut before single spaces, where no match of the pattern can span."""
        if BROAD_SPACE.search(text):
            found = map(self.matches.__getitem__, PATTERN.findall(text))
        else:
            first, *rest = text.split(" ")
            found = map(self.words.__getitem__, (first, *(" " + w for w in rest)))
        return np.frombuffer(b"".join(found), dtype=np.uint32).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_encoder(ranks: bytes) -> ByteEncoder:
    """The worker's own encoder, kept from task to task."""
    return ByteEncoder(ranks)


def token_digests(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """Replace column ``text`` by digests of its tokens.

    ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by one space) and
    ``decoded_sha256`` (of the bytes decoded from the ids). Null and empty texts
    have no tokens. Special tokens' names are ordinary text.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def compute(texts: list) -> list[pa.Array]:
        encoder, rows = byte_encoder(ranks.value), []
        for value in texts:
            ids = encoder.encode((value or b"").decode())
            written = " ".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(written).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
        return [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 3, (pa.int64(), pa.string(), pa.string()))]

    digests = [StructField(c, StringType()) for c in ("ids_sha256", "decoded_sha256")]
    return add_from_text(docs, text, [StructField("n_tokens", LongType()), *digests], compute)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(read_table(spark, tables_dir, "documents").select("doc_id", "text"), file)
