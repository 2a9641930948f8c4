"""BPE encoding and decoding of a corpus, with token ids that match the tokenizers library.

A small set of words makes up most of any corpus. Spark counts all words, and the most frequent are encoded once and
compiled into a transducer that tasks use for lookups. Only words missing from it fall back to pairwise BPE merges.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rangeledger.checkpoints import new_checkpoint_path
from rangeledger.llm.arrays import (
    to_binary_array,
    merge_by_mask,
    concat_lists,
    iter_batch_chunks,
    iter_text_chunks,
)
from rangeledger.llm.byte_bpe import ByteBpe
from rangeledger.llm.corpus import read_table, valid_utf8_text, staged
from rangeledger.llm.lexicon import Lexicon, compile_lexicon
from rangeledger.sources.files import Folder

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_LEXICON_WORDS = 100_000

_MAX_LEXICON_WORD_LENGTH = 64
# Larger chunks have fewer distinct words per byte, and each distinct word is looked up once per chunk.
_CHUNK_BYTES = 1 << 21
_SEQUENCE_BATCH_SIZE = 256


class Vocabulary:
    """A tokenizer loaded from ``path`` (default: ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``) and broadcast to executors."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            self._tables = spark.sparkContext.broadcast(
                vars(ByteBpe.from_json(file.read()))
            )

    @property
    def bpe(self) -> ByteBpe:
        """The tokenizer, accessible on both the driver and executors."""
        return ByteBpe(**self._tables.value)


def word_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus, as split by the tokenizer, with its ``frequency``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "text", 8 * _CHUNK_BYTES):
            words = pa.chunked_array(
                [
                    vocabulary.bpe.split(texts)[0]
                    for texts in iter_text_chunks(batch["text"])
                ]
            )
            yield pa.record_batch(words.value_counts().flatten(), ["word", "frequency"])

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_words, "word binary, frequency long"
    )
    return partial_counts.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def get_most_frequent_words(counts: DataFrame, limit: int) -> list[bytes]:
    """Return the words above the lowest frequency cutoff that selects at most ``limit`` words.

    A plain top-k would send ``limit`` words from every partition to one task, whereas the frequency histogram is small.
    """
    cutoff, remaining = 0, limit
    for frequency, n_words in (
        counts.groupBy("frequency").count().orderBy(F.desc("frequency")).take(limit + 1)
    ):
        remaining -= n_words
        if remaining < 0:
            cutoff = frequency
            break
    return (
        counts.where(F.col("frequency") > cutoff)
        .select("word")
        .toArrow()["word"]
        .to_pylist()
    )


@dataclass(frozen=True)
class Encoder:
    """A BPE encoder backed by a vocabulary and a lexicon file distributed to every executor."""

    vocabulary: Vocabulary
    lexicon_file: str

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        vocabulary: Vocabulary,
        max_lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> Encoder:
        """Build an encoder from the most frequent words in ``docs``. Lexicon size affects speed and memory, not token ids."""
        counts = word_counts(docs, vocabulary).where(
            F.length("word") <= _MAX_LEXICON_WORD_LENGTH
        )
        frequent_words = get_most_frequent_words(staged(counts), max_lexicon_words)
        ids = vocabulary.bpe.merge(pa.array(frequent_words, pa.binary())).to_pylist()
        spark = docs.sparkSession
        filename = f"lexicon-{uuid.uuid4().hex}.arrow"
        folder = Folder(spark, new_checkpoint_path(spark))
        folder.publish_bytes(filename, compile_lexicon(dict(zip(frequent_words, ids))))
        folder.discard_on_exit()
        spark.sparkContext.addFile(folder / filename)
        return cls(vocabulary, filename)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row, without truncation, padding or added special tokens.

        Null and empty texts produce no ids, and special tokens in the text map to their own ids. Rows are
        encoded independently, regardless of id or duplicates. Empty input produces empty output.
        """
        return self._encoded(docs, (), "ids array<int>", lambda ids: {})

    def round_trip(self, docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Like :meth:`encode`, but also return the ids ``packed`` as little-endian 32-bit integers and ``decoded`` to text.

        The ``carried`` columns are passed through unchanged.
        """
        vocabulary = self.vocabulary

        def pack_and_decode(ids: pa.ListArray) -> dict[str, pa.Array]:
            packed = to_binary_array(
                ids.flatten().to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
            )
            return {"packed": packed, "decoded": vocabulary.bpe.decode(ids)}

        return self._encoded(
            docs,
            carried,
            "ids array<int>, packed binary, decoded string",
            pack_and_decode,
        )

    def _encoded(
        self,
        docs: DataFrame,
        carried: Sequence[str],
        columns_ddl: str,
        derive_columns: Callable[[pa.ListArray], dict],
    ) -> DataFrame:
        # Avoid capturing self in the closure: executors would need the rest of the library to unpickle it.
        vocabulary = self.vocabulary
        lexicon_file = self.lexicon_file

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(SparkFiles.get(lexicon_file))
            for batch in iter_batch_chunks(batches, "text", _CHUNK_BYTES):
                ids = encode_texts(batch["text"], vocabulary.bpe, lexicon)
                passthrough_columns = {
                    name: batch[name] for name in ("doc_id", *carried)
                }
                yield pa.record_batch(
                    {**passthrough_columns, "ids": ids, **derive_columns(ids)}
                )

        texts = docs.select(
            F.col("doc_id").cast("long"), *carried, valid_utf8_text().alias("text")
        )
        return texts.mapInArrow(
            encode_batches,
            StructType([*texts.schema[:-1], *StructType.fromDDL(columns_ddl)]),
        )


def encode_texts(texts: pa.Array, bpe: ByteBpe, lexicon: Lexicon) -> pa.ListArray:
    """Encode each text to token ids using the lexicon, falling back to BPE merges for missing words."""
    words, offsets = bpe.split(texts)
    words = words.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(words.dictionary)
    ids = merge_by_mask(
        in_lexicon, lexicon_ids, bpe.merge(words.dictionary.filter(~in_lexicon))
    )
    return concat_lists(ids.take(words.indices), offsets)


def decode_tokens(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including special tokens. A null array decodes to an empty string."""

    @F.arrow_udf("string")
    def decode_ids(sequences: pa.Array) -> pa.Array:
        chunks = (
            sequences.slice(start, _SEQUENCE_BATCH_SIZE)
            for start in range(0, len(sequences), _SEQUENCE_BATCH_SIZE)
        )
        return pa.concat_arrays(list(map(vocabulary.bpe.decode, chunks)))

    return decode_ids(ids)


def tokenize(
    docs: DataFrame, vocabulary_path: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, ``carried`` columns, ``n_tokens`` and ``ids``, with digests of the ids and decoded text."""
    vocabulary = Vocabulary(docs.sparkSession, vocabulary_path)
    encoded = Encoder.for_corpus(docs, vocabulary).round_trip(docs, carried)
    digests = [
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    ]
    return encoded.selectExpr(
        "doc_id", *carried, "CAST(size(ids) AS long) AS n_tokens", *digests, "ids"
    )


def token_report(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the ids and decoded text."""
    return tokenize(read_table(spark, data_dir, "documents"), vocabulary_path).drop(
        "ids"
    )
