"""Detect and redact secrets. High-recall regexes generate candidates, and a random forest filters out false positives.

Inference runs row by row, so a scan is a single pass over the texts with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.lookup import let
from namelink.llm.batches import make_text_udf
from namelink.llm.documents import with_struct_fields
from namelink.llm.forest import RandomForest, train_forest
from namelink.llm.secret_features import (
    CONTEXT_CHARS,
    PREFILTER_PATTERN,
    Candidate,
    Featurizer,
    load_common_words,
    find_candidates,
)

# Maximum number of labelled findings randomly sampled for training.
MAX_FINDINGS = 50_000

REDACTED = "[REDACTED]"

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        [("start", pa.int32()), *((name, pa.string()) for name in Candidate._fields)]
    )
)
_SECRET_TYPE = pa.struct(
    [("start", pa.int32()), ("length", pa.int32()), ("probability", pa.float64())]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_candidates", pa.int64()),
        ("secrets", pa.list_(_SECRET_TYPE)),
    ]
)


@dataclass(frozen=True)
class SecretModel:
    """Classifier that separates real secrets from false positives."""

    featurizer: Featurizer
    forest: RandomForest

    def probabilities(self, candidates: list[Candidate]) -> list[float]:
        """Return the probability that each candidate is a real secret."""
        features = np.array([self.featurizer(candidate) for candidate in candidates])
        return self.forest.probability(features).tolist() if candidates else []


def list_candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Return (doc_id, start, value, before, after, path) per candidate. Add `is_secret` to get labelled findings.

    Values are in plaintext, so treat the result as being as sensitive as the secrets themselves. Null and empty texts
    produce no rows, duplicate rows produce duplicate candidates, and a missing or null path becomes an empty string.
    """

    def extract_candidates(texts: pa.Array, paths: pa.Array) -> pa.Array:
        candidates_by_row = [[]] * len(texts)
        for row_idx, text, path in _prefilter_texts(texts, paths):
            candidates_by_row[row_idx] = [
                (start, *candidate) for start, candidate in find_candidates(text, path)
            ]
        return pa.array(candidates_by_row, _CANDIDATES_TYPE)

    return docs.select(
        "doc_id",
        F.inline(
            make_text_udf(docs.sparkSession, extract_candidates, _CANDIDATES_TYPE)(
                "text", _path_or_empty(path_column)
            )
        ),
    )


def train_secret_model(
    findings: DataFrame,
    max_findings: int = MAX_FINDINGS,
    dictionary: list[str] | None = None,
    n_trees: int = 40,
    max_depth: int = 9,
) -> SecretModel:
    """Train on labelled `findings` (value, before, after, path, is_secret), e.g. from `generate_synthetic_findings`.

    Findings without a value or a label are dropped, other nulls become empty strings, and rows are deduplicated.
    Raises ValueError unless the sample contains both classes. `dictionary` defaults to `load_common_words()`.
    """
    valid_findings = findings.filter(
        "length(value) > 0 AND is_secret IS NOT NULL"
    ).selectExpr(
        "value",
        f"right(nvl(before, ''), {CONTEXT_CHARS}) AS before",
        f"left(nvl(after, ''), {CONTEXT_CHARS}) AS after",
        "nvl(path, '') AS path",
        "is_secret",
    )
    sample = (
        valid_findings.distinct()
        .orderBy(F.xxhash64(*valid_findings.columns))
        .limit(max_findings)
        .collect()
    )
    candidates = [Candidate(*row[:4]) for row in sample]
    labels = [row.is_secret for row in sample]
    if len(set(labels)) < 2:
        raise ValueError("Training needs both true and false findings")
    featurizer = Featurizer(candidates, labels, dictionary or load_common_words())
    features = np.array([featurizer(candidate) for candidate in candidates])
    return SecretModel(
        featurizer,
        train_forest(
            findings.sparkSession, features, np.array(labels), n_trees, max_depth
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Replace secrets in `text` with `[REDACTED]`, and add `n_candidates` and `secrets` (start, length, probability).

    Positions are zero-based character offsets into the original text. Secret values are not returned. Null texts and
    texts without secrets are unchanged. A missing or null path is treated as neutral evidence.
    """

    def scan_text(text: str, path: str) -> tuple[str | None, int, list[tuple]]:
        candidates = list(find_candidates(text, path))
        scored = zip(
            candidates, model.probabilities([candidate for _, candidate in candidates])
        )
        secrets = [
            (start, len(value), prob)
            for (start, (value, *_)), prob in scored
            if prob >= min_probability
        ]
        bounds = [
            0,
            *(
                offset
                for start, length, _ in secrets
                for offset in (start, start + length)
            ),
            len(text),
        ]
        redacted = REDACTED.join(
            text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        return redacted if secrets else None, len(candidates), secrets

    def scan_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        results = [(None, 0, [])] * len(texts)
        for row_idx, text, path in _prefilter_texts(texts, paths):
            results[row_idx] = scan_text(text, path)
        return pa.array(results, _SCAN_RESULT_TYPE)

    scan_result = make_text_udf(docs.sparkSession, scan_batch, _SCAN_RESULT_TYPE)(
        "text", _path_or_empty(path_column)
    )
    # The UDF only returns modified texts, so fall back to the original for the rest.
    result_with_text = let(
        scan_result,
        lambda result: result.withField(
            "text", F.coalesce(result["text"], F.col("text"))
        ),
    )
    return with_struct_fields(docs, result_with_text, _SCAN_RESULT_TYPE.names)


def _path_or_empty(column: str | None) -> Column:
    return F.col(column).cast("string") if column else F.lit("")


def _prefilter_texts(
    texts: pa.Array, paths: pa.Array
) -> Iterator[tuple[int, str, str]]:
    """Yield (row index, text, path) for each text that may contain a candidate."""
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    ).to_pylist():
        yield row_idx, texts[row_idx].as_py(), paths[row_idx].as_py() or ""
