"""Allow or block URLs using explicit rules, falling back to logistic regression on character n-grams.

Classification uses only Spark SQL expressions, so it is a single narrow pass that reads only the URL and id columns.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.llm.columns import ascii_lower, text_or_empty
from tillscore.sources.scratch import materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
# Magnitude of the log-odds for a model trained on a single class.
_SATURATED_LOG_ODDS = 20.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic model whose log-odds of blocking is the intercept plus the weights of a URL's n-gram hash buckets."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        buckets: int = 1 << 15,
        reg_param: float = 0.01,
        max_training_rows: int = 200_000,
    ) -> "UrlModel":
        """Train on ``url`` and the boolean ``blocked`` label, with L2 regularisation.

        Duplicate rows and rows with nulls are dropped. Inputs larger than ``max_training_rows`` are sampled by hash.
        A model trained on one class always predicts that class; one trained on no rows allows every URL.
        """
        examples = (
            labelled_urls.select("url", F.col("blocked").cast("double").alias("label"))
            .dropna()
            .distinct()
        )
        sample = examples.orderBy(F.xxhash64("url"), "url", "label").limit(
            max_training_rows
        )
        terms = _ngram_buckets(*_parse_host_and_path(), buckets).cast("array<string>")
        weights = [0.0] * buckets
        with temporary_tables(labelled_urls.sparkSession):
            training = materialize(sample.select("label", terms.alias("terms")))
            labels = {
                row.label for row in training.select("label").distinct().collect()
            }
            if len(labels) < 2:
                return cls(
                    _SATURATED_LOG_ODDS if 1.0 in labels else -_SATURATED_LOG_ODDS,
                    tuple(weights),
                )
            vectorizer = CountVectorizer(
                inputCol="terms", outputCol="features", vocabSize=buckets
            ).fit(training)
            estimator = LogisticRegression(
                regParam=reg_param, standardization=False, tol=1e-4
            )
            model = estimator.fit(vectorizer.transform(training))
        for bucket, weight in zip(vectorizer.vocabulary, model.coefficients.toArray()):
            weights[int(bucket)] = round(float(weight), 6)
        return cls(round(model.intercept, 6), tuple(weights))

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        buckets = _ngram_buckets(host, path, len(self.weights))
        log_odds = F.aggregate(
            buckets, F.lit(self.intercept), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-log_odds))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    id_col: str = "page_id",
) -> DataFrame:
    """Return ``id_col``, host, path, rule, verdict and block_probability for each row of ``pages``.

    The host runs from the first ``://`` in ``url`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule
    takes precedence, with ties going to the earlier rule. If none matches, ``rule`` is null and the URL is blocked
    when its probability is at least ``threshold``. URLs are never truncated, duplicate rows get the same result, and
    other columns are ignored.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    scored = pages.select(id_col, *_parse_host_and_path()).select(
        "*",
        longest_match.alias("rule"),
        pushdown_barrier(model.block_probability(host, path)).alias(
            "block_probability"
        ),
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("rule.verdict", model_verdict).alias("verdict")
    return scored.select(
        id_col,
        host,
        path,
        F.col("rule.name").alias("rule"),
        verdict,
        "block_probability",
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _ngram_buckets(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the host and path n-grams; ``^`` and ``$`` mark each part's start and end."""

    def hash_char_ngrams(part: Column, namespace: str) -> Column:
        padded = F.concat(F.lit("^^"), part, F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"), 1)
                for n in _NGRAM_LENGTHS
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(buckets)),
        )

    return F.array_union(
        hash_char_ngrams(host, "host"), hash_char_ngrams(ascii_lower(path), "path")
    )
