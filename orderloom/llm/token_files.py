"""Store token ids as Arrow stream files of fixed-length sequences for model training.

A dataset is a directory of `*.arrows` files and a Parquet `manifest` that records their order.
Documents are concatenated in `doc_id` order. Each row of a file is one sequence:

- `input_ids`, `attention_mask`: fixed-size lists. Only the last sequence of a file is padded.
- `doc_ids`, `doc_ends`: the documents that end in the sequence, and their exclusive end offsets.

Documents never span files. Each task attempt uses unique file names and the manifest lists only
files from successful attempts, so a lost executor can at worst leave unreferenced files behind.
"""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom import files
from orderloom.llm import corpus
from orderloom.llm.arrays import RaggedArray, from_arrow_lists, sizes_to_offsets
from orderloom.llm.tasks import pieces, distribute_library
from orderloom.llm.vocabulary import CachedWordEncoder, broadcast_vocabulary

_MANIFEST_SCHEMA = (
    "task long, file_no long, name string, n_tokens long, n_sequences long"
)
_BATCH_TOKENS = 1 << 19
_WORDS_PER_CALL = 1000
# The byte-level pre-tokenizer does not split plain words; it only remaps the leading space.
_PLAIN_WORD = r"\A ?[A-Za-z]+\z"
_SPELLED_SPACE = "Ġ"


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout settings. Files roll over shortly after reaching `file_tokens` tokens."""

    sequence_length: int = 2048
    end_id: int = 0
    pad_id: int = 0
    file_tokens: int = 1 << 28

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.file_tokens) < 1
            or min(self.end_id, self.pad_id) < 0
        ):
            raise ValueError("Lengths must be positive, and ids must not be negative.")


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
) -> DataFrame:
    """Tokenize each text with the `tokenizers` library, append the end id, and write a new dataset.

    All rows are written, including duplicates; an empty text produces only the end id. Null ids
    sort first, and rows that share an id are ordered deterministically based on their text. Empty
    input produces an empty manifest. `folder` must be accessible to Arrow, and the write fails if
    it already contains a dataset. Returns the manifest.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    write_partition = partial(
        _write_files,
        _qualified_uri(spark, folder),
        broadcast_vocabulary(spark, vocabulary),
        layout,
    )
    (
        docs.select(corpus.text(), corpus.doc_id(), corpus.text_version())
        .repartitionByRange("doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .write.parquet(files.join(folder, "manifest"))
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's `path`, `n_tokens`, `n_sequences`, `first_token` and `first_sequence`."""
    preceding_files = Window.orderBy("task", "file_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(files.join(folder, "manifest"))
        .select(
            F.concat_ws("/", F.lit(_qualified_uri(spark, folder)), "name").alias(
                "path"
            ),
            "n_tokens",
            "n_sequences",
            F.zeroifnull(F.sum("n_tokens").over(preceding_files)).alias("first_token"),
            F.zeroifnull(F.sum("n_sequences").over(preceding_files)).alias(
                "first_sequence"
            ),
        )
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, `token_ids` (end id included) and global `start` offset."""
    distribute_library(spark)
    manifest = read_manifest(spark, folder).select("path", "first_token")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        _read_files, "doc_id long, start long, token_ids array<int>"
    )


class TokenSequenceReader:
    """Random-access reader for the sequences in a memory-mapped local file."""

    def __init__(self, path: str) -> None:
        _, local_path = fs.FileSystem.from_uri(path)
        self._table = pa.ipc.open_stream(pa.memory_map(local_path)).read_all()

    def __len__(self) -> int:
        return self._table.num_rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's input ids and attention mask as zero-copy views of the file."""
        return (
            self._table["input_ids"][index].values,
            self._table["attention_mask"][index].values,
        )


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


@lru_cache(maxsize=1)
def _get_cached_encoder(content: str) -> tuple[CachedWordEncoder, int]:
    """Return the encoder and its maximum token id, cached across tasks in each Python worker."""
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    split_chars = "".join(set(string.punctuation).difference(*added_tokens))
    encode_words = partial(
        _encode_words, tokenizer, any(map(str.isalpha, added_tokens))
    )
    return CachedWordEncoder(encode_words, split_chars), max(
        tokenizer.get_vocab().values()
    )


def _encode_words(
    tokenizer: Tokenizer, has_added_words: bool, words: list[str]
) -> RaggedArray:
    """Return the token ids of each word.

    The tokenizer spends most of its time on pre-tokenization and offset tracking. Plain words need
    neither, so they go directly to its model unless they could contain an added token.
    """
    matches = pc.match_substring_regex(pa.array(words, pa.large_string()), _PLAIN_WORD)
    is_plain = matches.to_numpy(zero_copy_only=False) & (not has_added_words)
    ids = []
    sizes = []
    tokenize = tokenizer.model.tokenize
    for word in compress(words, is_plain):
        tokens = tokenize(word.replace(" ", _SPELLED_SPACE))
        ids += [token.id for token in tokens]
        sizes.append(len(tokens))
    remaining_words = list(compress(words, ~is_plain))
    for start in range(0, len(remaining_words), _WORDS_PER_CALL):
        word_batch = remaining_words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        sizes += np.bincount(encoding.word_ids, minlength=len(word_batch)).tolist()
    plain_first_ids = RaggedArray(
        np.array(ids, np.int32), sizes_to_offsets(np.array(sizes, np.int64))
    )
    return plain_first_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))


class _SequencePacker:
    """Packs a stream of documents into batches of fixed-length sequences."""

    def __init__(self, layout: TokenFileLayout, max_token_id: int) -> None:
        self._layout = layout
        fits_uint16 = max(max_token_id, layout.end_id, layout.pad_id) < 1 << 16
        self._tokens = np.empty(0, np.uint16 if fits_uint16 else np.uint32)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())
        self.n_tokens = 0
        self.schema = self._take(0).schema

    def add(self, doc_ids: pa.Array, tokens: RaggedArray) -> Iterator[pa.RecordBatch]:
        """Buffer the documents and yield any full batches."""
        ids = tokens.values.astype(self._tokens.dtype)
        end_offsets = tokens.offsets[1:]
        terminated_ids = np.insert(ids, end_offsets, self._layout.end_id)
        self._ends = np.append(
            self._ends, len(self._tokens) + np.cumsum(tokens.sizes + 1)
        )
        self._tokens = np.append(self._tokens, terminated_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_tokens += len(terminated_ids)
        sequences_per_batch = math.ceil(_BATCH_TOKENS / self._layout.sequence_length)
        while len(self._tokens) >= sequences_per_batch * self._layout.sequence_length:
            yield self._take(sequences_per_batch)

    def finish(self) -> pa.RecordBatch:
        """Flush the remaining tokens, padding the last sequence to full length."""
        return self._take(math.ceil(len(self._tokens) / self._layout.sequence_length))

    def _take(self, n_sequences: int) -> pa.RecordBatch:
        sequence_length = self._layout.sequence_length
        padded_size = n_sequences * sequence_length
        unpadded_ids = self._tokens[:padded_size]
        ids = np.pad(
            unpadded_ids,
            (0, padded_size - len(unpadded_ids)),
            constant_values=self._layout.pad_id,
        )
        offsets = np.searchsorted(
            self._ends, np.arange(n_sequences + 1) * sequence_length, "right"
        )
        n_complete_docs = int(offsets[-1])
        doc_ends = ((self._ends[:n_complete_docs] - 1) % sequence_length + 1).astype(
            np.int32
        )
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(ids), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(padded_size) < len(unpadded_ids)), sequence_length
            ),
            "doc_ids": RaggedArray(self._doc_ids[:n_complete_docs], offsets).to_lists(),
            "doc_ends": RaggedArray(doc_ends, offsets).to_lists(),
        }
        self._tokens = self._tokens[padded_size:]
        self._ends, self._doc_ids = (
            self._ends[n_complete_docs:] - padded_size,
            self._doc_ids[n_complete_docs:],
        )
        return pa.record_batch(columns)


def _write_files(
    uri: str,
    vocabulary: Broadcast[str],
    layout: TokenFileLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents and yield a manifest row for each file."""
    encode, max_token_id = _get_cached_encoder(vocabulary.value)
    file_system, folder = fs.FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    chunks = pieces(batches)
    for file_no, first_chunk in enumerate(chunks):
        file_name = f"tokens-{partition_id:06d}-{file_no:04d}-{uuid.uuid4().hex}.arrows"
        packer = _SequencePacker(layout, max_token_id)
        file_system.create_dir(folder)
        with (
            file_system.open_output_stream(files.join(folder, file_name)) as sink,
            pa.ipc.new_stream(sink, packer.schema) as writer,
        ):
            for chunk in chain([first_chunk], chunks):
                for batch in packer.add(chunk["doc_id"], encode(chunk["text"])):
                    writer.write_batch(batch)
                if packer.n_tokens >= layout.file_tokens:
                    break
            writer.write_batch(packer.finish())
        entry = {
            "task": partition_id,
            "file_no": file_no,
            "name": file_name,
            "n_tokens": packer.n_tokens,
        }
        n_sequences = math.ceil(packer.n_tokens / layout.sequence_length)
        yield pa.RecordBatch.from_pylist([{**entry, "n_sequences": n_sequences}])


def _read_files(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(listing.to_pylist() for listing in listings):
        file_system, path = fs.FileSystem.from_uri(entry["path"])
        start = entry["first_token"]
        pending_ids = np.empty(0, np.int32)
        with file_system.open_input_stream(path) as source:
            for batch in pa.ipc.open_stream(source):
                sequences, doc_ends = batch["input_ids"], from_arrow_lists(
                    batch["doc_ends"]
                )
                ids = np.append(
                    pending_ids, sequences.flatten().to_numpy().astype(np.int32)
                )
                batch_end_offsets = (
                    doc_ends.rows * sequences.type.list_size + doc_ends.values
                )
                offsets = np.append(0, len(pending_ids) + batch_end_offsets)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_ids"].flatten(),
                        "start": start + offsets[:-1],
                        "token_ids": RaggedArray(
                            ids[: offsets[-1]], offsets
                        ).to_lists(),
                    }
                )
                start, pending_ids = start + offsets[-1], ids[offsets[-1] :]
