"""SentencePiece encoding with segmentations sampled without replacement, and decoding.

Training on several segmentations of a text (subword regularisation) makes a model robust to how
words are tokenised. Encoding and decoding both work row by row and need no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tieout.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    map_text_chunks,
    share,
)
from tieout.llm.piece_lattice import Lattice
from tieout.llm.piece_search import PerturbedSearch
from tieout.llm.piece_vocabulary import PieceVocabulary

_SAMPLE_FIELDS = "sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    num_samples: int = 3,
    *,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample `num_samples` distinct segmentations of each row's full text, or all if it has fewer.

    Each output row has the key, a zero-based `sample` index, the piece `ids` and their
    `log_probability`. Sample 0 is drawn from the full distribution, and later samples are drawn
    without replacement. A smaller `alpha` flattens the distribution. `log_inclusion` is the log
    inclusion probability: weighting samples by exp(log_probability - log_inclusion) gives an
    unbiased estimate of any expectation over all segmentations. `round_trip` indicates whether the
    ids decode to the original text.

    Sampling depends only on the seed, key and text, so duplicate rows get identical samples. A null
    key is treated like any other key. A null or empty text has one segmentation, with no ids.
    """
    if num_samples < 1:
        raise ValueError("at least one sample must be drawn")
    broadcast_vocab = share(vocabulary)
    seeded_df = docs.select(
        col(key).alias("key"),
        xxhash64(lit(seed), key).alias("seed"),
        coalesce(make_valid_utf8(text), lit("")).alias("text"),
    )
    schema = f"key {seeded_df.schema['key'].dataType.simpleString()}, {_SAMPLE_FIELDS}"
    samples_df = map_text_chunks(
        seeded_df,
        lambda chunk: _sample_chunk(chunk, broadcast_vocab.value, num_samples, alpha),
        schema,
    )
    return samples_df.withColumnRenamed("key", key)


def decode_pieces(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text.

    Null input returns null. Null, unknown and control ids are skipped, and invalid UTF-8 bytes are
    replaced with U+FFFD.
    """
    broadcast_vocab = share(vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(id_lists)

    limit_arrow_batch_size(SparkSession.active())
    return make_valid_utf8(arrow_udf(decode, "binary")(ids).cast("string"))


def _sample_chunk(
    chunk: pa.RecordBatch, vocabulary: PieceVocabulary, num_samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    """Yield the sampled segmentations of a chunk in input row order."""
    samples = pa.concat_batches(
        list(_draw_samples(chunk, vocabulary, num_samples, alpha))
    ).sort_by("row")
    input_rows = chunk.take(samples["row"])
    round_trip = pc.equal(
        vocabulary.decode(samples["ids"]), input_rows["text"].cast(pa.binary())
    )
    yield samples.set_column(0, "key", input_rows["key"]).append_column(
        "round_trip", round_trip
    )


def _draw_samples(
    chunk: pa.RecordBatch, vocabulary: PieceVocabulary, num_samples: int, alpha: float
) -> Iterator[pa.RecordBatch]:
    def make_batch(
        row_ids: np.ndarray, sample_id: int, *columns: object
    ) -> pa.RecordBatch:
        names = ["row", "sample", "ids", "log_probability", "log_inclusion"]
        return pa.record_batch(
            [row_ids, np.full(len(row_ids), sample_id, np.int32), *columns], names
        )

    sizes = pc.binary_length(chunk["text"]).to_numpy()
    empty_rows = np.flatnonzero(sizes == 0)
    non_empty_rows = np.flatnonzero(sizes)
    empty_id_lists = pa.array([[]] * len(empty_rows), pa.list_(pa.int32()))
    yield make_batch(empty_rows, 0, empty_id_lists, *np.zeros((2, len(empty_rows))))
    if len(non_empty_rows):
        lattice = Lattice(chunk["text"].take(non_empty_rows), vocabulary, alpha)
        search = PerturbedSearch(
            lattice,
            chunk["seed"].to_numpy()[non_empty_rows].view(np.uint64),
            num_samples,
        )
        # Inclusion probabilities are only known after the last path has been sampled.
        for sample_id, paths in enumerate(
            [search.next_paths() for _ in range(num_samples)]
        ):
            ids = to_list_array(paths.bounds, paths.pieces)
            log_inclusion = search.log_inclusion(paths)
            yield make_batch(
                non_empty_rows[paths.texts],
                sample_id,
                ids,
                paths.log_probabilities,
                log_inclusion,
            )
