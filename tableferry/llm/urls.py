"""URL classification by allow and block rules, falling back to a trained model if none matches.

The model is a logistic regression on hashed character n-grams of the host and path. It has a fixed
size, so classifying any number of URLs takes a single pass with no shuffle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    arrow_udf,
    coalesce,
    col,
    flatten,
    from_json,
    lit,
    regexp_extract,
    startswith,
    substring_index,
    try_element_at,
    when,
    xxhash64,
)

from tableferry.errors import InvalidArgument
from tableferry.functions.text import ascii_lower
from tableferry.llm.batches import SLICE_BYTES, slice_by_text_size
from tableferry.llm.optimize import minimize, sigmoid
from tableferry.llm.ragged import get_bytes_and_offsets, expand_indices
from tableferry.llm.words import mix_bits, rabin_karp

ALLOW, BLOCK = "allow", "block"

_NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise InvalidArgument(
                f"a rule allows or blocks a host in lower case: {self}"
            )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket and a bias term."""

    weights: np.ndarray
    bias: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that a URL with this host and path should be blocked."""

        def predict_proba(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            log_odds = np.full(len(hosts), self.bias)
            for field_idx, texts in enumerate((hosts, paths)):
                for chunk in slice_by_text_size(texts, SLICE_BYTES // 8):
                    row_idx, bucket_idx, values = _hash_ngrams(
                        texts[chunk], field_idx, len(self.weights)
                    )
                    np.add.at(
                        log_odds[chunk], row_idx, self.weights[bucket_idx] * values
                    )
            return pa.array(sigmoid(log_odds))

        return arrow_udf(predict_proba, "double")(host, path)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if the URL is null or lacks ``://``.

    The host extends from the first ``://`` to any of ``/?#``, and the path from there to any of ``?#``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return ascii_lower(host), path


def train_url_model(
    labeled_df: DataFrame,
    *,
    sample_size: int = 50_000,
    buckets: int = 2**18,
    penalty: float = 0.02,
    seed: int = 0,
) -> UrlModel:
    """Fit the model on at most ``sample_size`` rows of ``url`` and ``blocked``, sampled by hash.

    Rows with a null in either column are dropped, and duplicates are kept. With no training data,
    the model predicts 0.5 for every URL.
    """
    valid_df = labeled_df.select("url", col("blocked").cast("boolean")).dropna()
    sample = (
        valid_df.orderBy(xxhash64(lit(seed), "url"), "blocked")
        .limit(sample_size)
        .select(*parse_host_and_path(col("url")), col("blocked").cast("double"))
        .toDF("host", "path", "blocked")
        .toArrow()
    )
    labels = sample["blocked"].to_numpy()
    field_features = (
        _hash_ngrams(sample[field_idx].combine_chunks(), field_idx, buckets)
        for field_idx in (0, 1)
    )
    row_idx, bucket_idx, values = map(np.concatenate, zip(*field_features))
    active_buckets, feature_idx = np.unique(bucket_idx, return_inverse=True)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            np.bincount(row_idx, params[feature_idx] * values, len(labels)) + params[-1]
        )
        errors = sigmoid(log_odds) - labels
        gradient = np.append(
            np.bincount(feature_idx, errors[row_idx] * values, len(active_buckets)),
            errors.sum(),
        )
        log_loss = np.logaddexp(0, log_odds).sum() - log_odds @ labels
        return log_loss + penalty / 2 * params @ params, gradient + penalty * params

    fitted_params = minimize(compute_loss_and_gradient, len(active_buckets) + 1)
    weights = np.zeros(buckets, np.float32)
    weights[active_buckets] = fitted_params[:-1]
    return UrlModel(weights, float(fitted_params[-1]))


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``block_probability``, ``rule`` and ``verdict`` based on ``url``.

    The matching rule with the longest combined host and path takes precedence, and block rules win
    ties. ``rule`` holds its host and path, or null if none matches. In that case the URL is
    blocked if its probability exceeds ``threshold``.

    A null or malformed URL has an empty host and path, matches no rule, and is scored by the
    model's bias alone. Rows are classified independently, including duplicates, and URLs are not
    truncated. Existing columns with the output names are replaced, and empty input returns no rows.
    """
    host, path = col("host"), col("path")
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages_df.withColumns(
            dict(zip(("host", "path"), parse_host_and_path(col("url"))))
        )
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("rule", _match_longest_rule(host, path, rules))
        .withColumns(
            {
                "rule": col("rule.name"),
                "verdict": coalesce("rule.verdict", model_verdict),
            }
        )
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``verdict`` and ``name`` of the longest matching rule, looked up by domain suffix."""
    rules_by_host = defaultdict(list)
    for rule in rules:
        name = rule.host + rule.path
        rules_by_host[rule.host].append(
            {
                "length": len(name),
                "verdict": rule.verdict,
                "name": name,
                "path": rule.path,
            }
        )
    schema = "map<string, array<struct<length: int, verdict: string, name: string, path: string>>>"
    rule_map = from_json(lit(json.dumps(rules_by_host)), schema)
    depths = sorted({domain.count(".") + 1 for domain in rules_by_host} or {1})
    suffix_lookups = (
        try_element_at(rule_map, substring_index(host, ".", -depth)) for depth in depths
    )
    candidate_rules = flatten(array_compact(array(*suffix_lookups)))
    return array_max(
        F.filter(candidate_rules, lambda rule: startswith(path, rule["path"]))
    )


def _hash_ngrams(
    texts: pa.Array, field_idx: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's row index, hash bucket and value. Values are L2-normalized per row."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("^", texts.cast(pa.string()), "$", "")
    )
    # Skip UTF-8 continuation bytes, which have the form 10xxxxxx.
    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    first_char_idx = np.searchsorted(char_offsets, offsets)
    byte_hashes = mix_bits(data + np.uint64(256 * field_idx + 1))
    rows, hashes = [], []
    for ngram_size in _NGRAM_SIZES:
        row_idx, positions = expand_indices(
            np.maximum(np.diff(first_char_idx) - ngram_size + 1, 0)
        )
        starts = first_char_idx[row_idx] + positions
        rows.append(row_idx)
        hashes.append(
            rabin_karp(
                byte_hashes, char_offsets[starts], char_offsets[starts + ngram_size]
            )
        )
    row_idx = np.concatenate(rows)
    bucket_idx = mix_bits(np.concatenate(hashes)) % np.uint64(num_buckets)
    return (
        row_idx,
        bucket_idx.astype(np.int64),
        1 / np.sqrt(np.bincount(row_idx)[row_idx]),
    )
