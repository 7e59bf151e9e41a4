"""Incremental token counts that are updated after edits without retokenizing the full text.

Each document has a segment tree of its counts in a regular column, which can be stored with the
text. Downstream jobs that mask, correct or trim the text retokenize only the affected regions.
Neither step requires a shuffle.
"""

import base64
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tieout.llm.batches import share, to_struct_array, make_text_udf
from tieout.llm.token_tree import PRE_TOKEN_PATTERN, TokenTree

# The built-in pre-tokenizer overflows its stack on whitespace runs much longer than this.
_MAX_SAFE_RUN_LENGTH = 100_000
_COUNT_RESULT_TYPE = (
    "text string, characters array<int>, tokens array<int>, encoded bigint"
)
_EDITS_TYPE = "array<struct<start bigint, end bigint, replacement string>>"


class ByteBpe:
    """A byte-level BPE tokenizer, loaded from a file with one base64 token and its rank per line."""

    def __init__(self, ranks_path: str) -> None:
        self._lines = Path(ranks_path).read_bytes()

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        pairs = map(bytes.split, self._lines.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        return tiktoken.Encoding(
            "", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def count(self, text: str) -> int:
        """Count the tokens in `text`, treating special-token strings as ordinary text."""
        if len(text) <= _MAX_SAFE_RUN_LENGTH:
            return len(self._encoding.encode_ordinary(text))
        return sum(
            map(
                len,
                map(
                    self._encoding.encode_ordinary,
                    regex.findall(PRE_TOKEN_PATTERN, text),
                ),
            )
        )


def count_tokens(docs: DataFrame, tokenizer: ByteBpe, text: str = "text") -> DataFrame:
    """Add or replace `n_tokens` and the `token_tree` column used by `apply_edits`.

    Null and empty texts have 0 tokens. Rows are counted independently and are not deduplicated.
    """
    result = _make_count_udf(tokenizer)(make_valid_utf8(text))
    return _unpack_token_tree(docs.withColumn("token_tree", result), {})


def apply_edits(
    docs: DataFrame, edits: Column | str, tokenizer: ByteBpe, text: str = "text"
) -> DataFrame:
    """Apply text edits to the output of `count_tokens`, updating `token_tree` and `n_tokens`.

    `edits` is an array of `(start, end, replacement)` with zero-based code point offsets. Each edit
    applies to the result of the previous one. Also adds or replaces `n_reencoded`, the number of
    characters that were retokenized.

    Offsets are clamped to the text, and an end that is null or before the start removes nothing.
    Null edits and edits with a null start are skipped. A null replacement is treated as empty. Null
    text stays null unless something is inserted. Rows with a missing tree are fully retokenized.
    """
    edits = col(edits) if isinstance(edits, str) else edits
    result = _make_count_udf(tokenizer)(
        make_valid_utf8(text), "token_tree", edits.cast(_EDITS_TYPE)
    )
    output_fields = {text: "text", "n_reencoded": "encoded"}
    return _unpack_token_tree(docs.withColumn("token_tree", result), output_fields)


def _unpack_token_tree(df: DataFrame, output_fields: dict[str, str]) -> DataFrame:
    """Extract `n_tokens` and `output_fields` as columns, leaving only the trees in `token_tree`."""
    result = col("token_tree")
    token_columns = {
        "n_tokens": result["tokens"][1].cast("bigint"),
        "token_tree": result.dropFields("text", "encoded"),
    }
    return df.withColumns(
        token_columns | {name: result[field] for name, field in output_fields.items()}
    )


def _make_count_udf(tokenizer: ByteBpe) -> Callable[..., Column]:
    broadcast = share(tokenizer)
    return make_text_udf(
        lambda *columns: _count_chunk_tokens(broadcast.value, *columns),
        _COUNT_RESULT_TYPE,
    )


def _count_chunk_tokens(
    tokenizer: ByteBpe,
    texts: pa.Array,
    stored_trees: pa.Array | None = None,
    edits: pa.Array | None = None,
) -> pa.StructArray:
    """Build or update the token trees for a chunk. Texts are returned only if edits are given."""
    nulls = [None] * len(texts)
    originals = texts.to_pylist()
    trees = [
        TokenTree(tokenizer.count, text or "", **state or {})
        for text, state in zip(
            originals, stored_trees.to_pylist() if stored_trees else nulls, strict=True
        )
    ]
    edited = (
        map(_apply_tree_edits, trees, originals, edits.to_pylist()) if edits else nulls
    )
    return to_struct_array(
        text=pa.array(edited, pa.string()),
        characters=pa.array([tree.characters for tree in trees], pa.list_(pa.int32())),
        tokens=pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
        encoded=pa.array([tree.characters_encoded for tree in trees], pa.int64()),
    )


def _apply_tree_edits(
    tree: TokenTree, original: str | None, edits: list[dict | None] | None
) -> str | None:
    for edit in edits or []:
        if edit and edit["start"] is not None:
            start = min(max(edit["start"], 0), len(tree.text))
            end = min(max(edit["end"] or 0, start), len(tree.text))
            tree.replace(start, end, edit["replacement"] or "")
    return None if original is None and not tree.text else tree.text
