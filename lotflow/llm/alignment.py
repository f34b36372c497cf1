"""Token alignment between two tokenizers, for cross-vocabulary distillation.

A *cut* is a byte offset where both tokenizers end a token, and the tokens between two cuts are a *group*.
Each byte range produces a fragment: an open prefix, closed groups, and an open suffix. Merging two
adjacent fragments closes at most one more group. Merging is associative, so the chunks of a large text
are aligned in parallel and combined by tree reduction. Closed groups are not shuffled between tree
levels; only the open ends are, and they hold a few tokens each.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lotflow.functions.columns import with_columns, literal, union_all
from lotflow.kernels.batches import group_slices
from lotflow.llm.splicing import (
    CHUNK_POSITION_SCHEMA,
    Chunking,
    Tokens,
    map_token_chunks,
    split_by_length,
)
from lotflow.llm.tokens import (
    DEFAULT_PIECE_MODEL,
    DEFAULT_TOKENIZER,
    SHARED_BYTES,
    Vocabulary,
    read_model,
)
from lotflow.llm.words import chunk_text_batches
from lotflow.operators.groups import map_groups
from lotflow.operators.joins import join_summary
from lotflow.sources.scratch import materialize

_INT_LIST_TYPE = pa.list_(pa.int32())

# Consecutive groups beginning at byte `start`. `a_ends[i]` and `b_ends[i]` are group i's exclusive end indices in the ids.
_RUN_SCHEMA = pa.schema(
    {"start": pa.int64()}
    | dict.fromkeys(["a_ids", "b_ids", "a_ends", "b_ends"], _INT_LIST_TYPE)
)

_OPEN_END_TYPE = pa.list_(_INT_LIST_TYPE)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "prefix": _OPEN_END_TYPE,
        "closed": pa.list_(pa.struct(_RUN_SCHEMA)),
        "last_cut": pa.int64(),
        "suffix": _OPEN_END_TYPE,
    }
)

# The token ids of an incomplete group, one list per tokenizer.
OpenEnd = Sequence[list[int]]


@dataclass(frozen=True)
class Fragment:
    """The tokens that end within a byte range. Fragments merge with `+`, and `Fragment()` is the identity.

    `prefix` holds the tokens before the first cut, `closed` the runs from there to `last_cut`, and
    `suffix` the remaining tokens. If the range has no cut, all tokens are in `prefix`.
    """

    prefix: OpenEnd = ([], [])
    closed: Sequence[dict] = ()
    last_cut: int | None = None
    suffix: OpenEnd = ([], [])

    @classmethod
    def of(cls, start: int, a: Tokens, b: Tokens) -> "Fragment":
        """Build the fragment for the range beginning at byte `start`. The start of a text counts as a cut."""
        a_ends, b_ends = _find_common_boundaries(a, b)
        # From here on, offsets include the leading space.
        cuts = (a.ends[a_ends - 1] + 1).tolist()
        if start == 0:
            a_ends, b_ends, cuts = (
                np.append(0, a_ends),
                np.append(0, b_ends),
                [0, *cuts],
            )
        if not cuts:
            return cls((a.ids.tolist(), b.ids.tolist()))
        (a_prefix, a_ids, a_suffix), (b_prefix, b_ids, b_suffix) = (
            np.split(tokens.ids, ends[[0, -1]])
            for tokens, ends in ((a, a_ends), (b, b_ends))
        )
        run = _make_run(
            cuts[0], a_ids, b_ids, a_ends[1:] - a_ends[0], b_ends[1:] - b_ends[0]
        )
        prefix = (a_prefix.tolist(), b_prefix.tolist())
        suffix = (a_suffix.tolist(), b_suffix.tolist())
        return cls(prefix, (run,) if len(cuts) > 1 else (), cuts[-1], suffix)

    def __add__(self, other: "Fragment") -> "Fragment":
        open_end = self.prefix if self.last_cut is None else self.suffix
        a_ids, b_ids = (
            left + right for left, right in zip(open_end, other.prefix, strict=True)
        )
        if self.last_cut is None:
            return Fragment((a_ids, b_ids), other.closed, other.last_cut, other.suffix)
        if other.last_cut is None:
            return Fragment(self.prefix, self.closed, self.last_cut, (a_ids, b_ids))
        boundary_run = _make_run(
            self.last_cut, a_ids, b_ids, [len(a_ids)], [len(b_ids)]
        )
        return Fragment(
            self.prefix,
            (*self.closed, boundary_run, *other.closed),
            other.last_cut,
            other.suffix,
        )


def align_tokens(
    docs: DataFrame,
    a_path: str | None = None,
    b_path: str | None = None,
    chunking: Chunking = Chunking(),
    fan_in: int = 16,
) -> DataFrame:
    """Encode each row's `text`, with a leading space, using tokenizers A and B, and align the tokens into groups.

    By default A is the byte-level vocabulary and B the SentencePiece model in `TOKENIZER_DIR`. Special
    token strings are encoded as ordinary text. Returns one row per run of groups: `doc_id`, the byte offset
    `start`, the tokens `a_ids` and `b_ids`, and each group's exclusive end index in `a_ends` and `b_ends`.
    A single-chunk text produces one run with a null `text_id`. A longer text is also aligned in full,
    as several runs that share a `text_id`; its fragments are merged `fan_in` at a time.

    A text that is null, empty, or cannot be encoded losslessly by both tokenizers produces one run with no
    tokens. Duplicate rows and rows with a null id are each aligned. Other columns are ignored regardless
    of their names, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    model_contents = read_model(a_path, DEFAULT_TOKENIZER), read_model(
        b_path, DEFAULT_PIECE_MODEL
    )
    space_markers = filter(
        None, {Vocabulary.of(content).space_mark for content in model_contents}
    )
    is_encodable = " AND ".join(
        [
            "is_valid_utf8(text)",
            *(f"NOT contains(text, {literal(marker)})" for marker in space_markers),
        ]
    )
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"IF({is_encodable}, text, '') AS text"
    )
    models, (short_texts, long_texts) = docs.sparkSession.sparkContext.broadcast(
        model_contents
    ), split_by_length(texts, chunking)

    leaves = map_token_chunks(
        long_texts,
        partial(_load_vocabularies, models),
        chunking,
        lambda *chunk: vars(Fragment.of(*chunk)),
        _FRAGMENT_SCHEMA,
    )
    chunked_runs = union_all(
        level.selectExpr("text_id", "inline(closed)")
        for level in _build_merge_tree(leaves, fan_in)
    )
    schema = from_arrow_schema(_RUN_SCHEMA.insert(0, pa.field("doc_id", pa.int64())))
    unchunked_runs = short_texts.mapInArrow(
        partial(_align_unchunked_texts, models), schema
    )
    return union_all(
        [
            unchunked_runs,
            join_summary(
                chunked_runs, long_texts.select("text_id", "doc_id"), ["text_id"]
            ),
        ]
    )


def _build_merge_tree(level: DataFrame, fan_in: int) -> Iterator[DataFrame]:
    """Yield materialized levels, from the leaves up to one fragment per text. Each holds only the groups it closed."""
    yield level
    while not (unmerged := level.where("chunks > 1").drop("closed")).isEmpty():
        siblings = with_columns(
            unmerged,
            child="chunk",
            chunk=f"chunk div {fan_in}",
            chunks=f"ceil(chunks / {fan_in})",
        )
        schema = from_arrow_schema(
            pa.schema([*CHUNK_POSITION_SCHEMA, *_FRAGMENT_SCHEMA])
        )
        level = materialize(
            map_groups(
                siblings,
                CHUNK_POSITION_SCHEMA.names,
                _merge_siblings,
                schema,
                ["child"],
                unread=["child"],
            )
        )
        yield level


def _merge_siblings(rows: pa.Table) -> pa.Table:
    positions = rows.select(CHUNK_POSITION_SCHEMA.names).to_pylist()
    fragments = [
        Fragment(**row)
        for row in rows.drop_columns(CHUNK_POSITION_SCHEMA.names).to_pylist()
    ]
    parents = [
        positions[group.start] | vars(sum(fragments[group], Fragment()))
        for group in group_slices(rows, CHUNK_POSITION_SCHEMA.names)
    ]
    return pa.Table.from_pylist(
        parents, pa.schema([*CHUNK_POSITION_SCHEMA, *_FRAGMENT_SCHEMA])
    )


def _load_vocabularies(models: Broadcast) -> list[Vocabulary]:
    return [Vocabulary.of(model).spaced() for model in models.value]


def _make_run(*values: object) -> dict:
    return dict(zip(_RUN_SCHEMA.names, values, strict=True))


def _find_common_boundaries(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of tokens in `a` and in `b` that precede each shared token boundary."""
    ends = np.concatenate([a.ends, b.ends])
    if len(ends):
        ends -= ends.min()
    is_common = np.bincount(ends).take(ends) == 2
    return tuple(
        np.flatnonzero(mask).astype(np.int32) + 1
        for mask in (is_common[: len(a.ids)], is_common[len(a.ids) :])
    )


def _align_unchunked_texts(
    models: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabularies = _load_vocabularies(models)
    for rows in chunk_text_batches(batches, size=SHARED_BYTES):
        tokens = (
            [Tokens.of(vocab, ids) for ids in vocab.encode_many(rows["text"])]
            for vocab in vocabularies
        )
        runs = pa.RecordBatch.from_pylist(
            [
                _make_run(0, a.ids, b.ids, *_find_common_boundaries(a, b))
                for a, b in zip(*tokens)
            ],
            _RUN_SCHEMA,
        )
        yield runs.add_column(0, "doc_id", rows["doc_id"])
