"""Count each set's tokens that occur in another group of its block, without exploding the tokens.

Sets are hashed into slices, and tokens into partitions. Each slice sends its distinct tokens and
their groups to the token partitions, which return the tokens found in multiple groups. Even a token
that occurs in nearly every set adds only one entry per slice to its partition, so hot tokens do not
cause skew.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from halfstar.llm import ragged
from halfstar.llm.words import mix64

_MULTI_GROUP_SENTINEL = np.iinfo(np.int64).min


def with_shared_counts(sets: DataFrame, n_slices: int) -> DataFrame:
    """Replace ``tokens`` in ``sets (block, key, group, tokens)`` with the count ``n_shared``."""

    def partition_tokens(members: pa.Table) -> pa.Table:
        tokens, row_indices = _block_scoped_tokens(members)
        _, tokens, token_groups = _find_token_groups(
            tokens, members["group"].to_numpy()[row_indices]
        )
        partitioned = _collect_by_key(
            "part", tokens % n_slices, tokens=tokens, holders=token_groups
        )
        return partitioned.append_column(
            "slice", pa.repeat(members["slice"][0], len(partitioned))
        )

    def find_shared_tokens(partitioned: pa.Table) -> pa.Table:
        (tokens, lengths), (token_groups, _) = map(
            ragged.from_lists, (partitioned["tokens"], partitioned["holders"])
        )
        codes, _, token_groups = _find_token_groups(tokens, token_groups)
        is_shared = token_groups[codes] == _MULTI_GROUP_SENTINEL
        slices = partitioned["slice"].to_numpy().repeat(lengths)
        return _collect_by_key("asker", slices[is_shared], shared=tokens[is_shared])

    def count_shared_tokens(members: pa.Table, shared_tokens: pa.Table) -> pa.Table:
        tokens, row_indices = _block_scoped_tokens(members)
        is_shared = pd.Index(tokens).isin(ragged.from_lists(shared_tokens["shared"])[0])
        n_shared = np.bincount(row_indices[is_shared], minlength=len(members))
        return members.drop_columns(["tokens", "slice"]).append_column(
            "n_shared", [n_shared]
        )

    sliced = sets.withColumn("slice", pmod(xxhash64("block", "key"), lit(n_slices)))
    schema = "part BIGINT, tokens ARRAY<BIGINT>, holders ARRAY<BIGINT>, slice BIGINT"
    partitioned = sliced.groupBy("slice").applyInArrow(partition_tokens, schema)
    shared_tokens = partitioned.groupBy("part").applyInArrow(
        find_shared_tokens, "asker BIGINT, shared ARRAY<BIGINT>"
    )
    cogrouped = sliced.groupBy("slice").cogroup(shared_tokens.groupBy("asker"))
    return cogrouped.applyInArrow(
        count_shared_tokens, f"{sets.drop('tokens').schema.toDDL()}, n_shared BIGINT"
    )


def _block_scoped_tokens(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened tokens, salted with their block id, and each token's row index."""
    tokens, lengths = ragged.from_lists(sets["tokens"])
    row_indices = ragged.parent_indices(lengths)
    return (
        mix64(tokens ^ sets["block"].to_numpy()[row_indices]).view(np.int64),
        row_indices,
    )


def _find_token_groups(
    tokens: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token codes, the distinct tokens, and each one's group (a sentinel if several)."""
    codes, distinct_tokens = pd.factorize(tokens)
    token_groups = np.empty(len(distinct_tokens), np.int64)
    token_groups[codes] = groups
    token_groups[codes[token_groups[codes] != groups]] = _MULTI_GROUP_SENTINEL
    return codes, distinct_tokens, token_groups


def _collect_by_key(key_name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Group by key and collect each column's values into a list."""
    order, (distinct_keys, lengths) = np.argsort(keys), np.unique(
        keys, return_counts=True
    )
    lists = {
        column: ragged.to_lists(values[order], lengths)
        for column, values in columns.items()
    }
    return pa.table({key_name: distinct_keys, **lists})
