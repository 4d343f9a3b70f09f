"""Detect credentials and classify them as examples or likely live, based on their owners across the corpus.

A value published by many unrelated owners is treated as a documentation example. A high-entropy value with a single
owner is likely a live credential. The scan runs entirely in the JVM, and values are only shuffled or stored as hashes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from tallystar.llm.expressions import entropy, merge_spans, replace_spans
from tallystar.llm.runtime import (
    select_id_and_text,
    materialize_with_cleanup,
    rewrite_texts,
    row_key,
    materialize_to_parquet,
)
from tallystar.operators.joins import lookup


class SecretType(NamedTuple):
    """A detection rule for one type of secret.

    The secret is capture ``group`` of ``pattern``. It must end the match and have at least ``min_length`` characters.
    Matches of a ``certain`` type are always reported; others are reported only if they look live.
    """

    name: str
    pattern: str
    group: int
    min_length: int
    certain: bool
    min_entropy: float
    needs: str = ""


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])"
)
SECRET_TYPES = (
    SecretType("assign", _ASSIGNMENT_PATTERN, 2, 6, True, 2.5),
    SecretType("access", r"AKIA[A-Z0-9]{16,}", 0, 20, True, 2.5),
    SecretType("hex", r"[0-9a-f]{24,}", 0, 24, True, 2.5),
    SecretType("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6, False, 2.5),
    SecretType("private_key", _PRIVATE_KEY_PATTERN, 1, 40, False, 4.0),
    SecretType(
        "random",
        r"(?<![\w+-])[\w+-]{24,}={0,2}",
        0,
        24,
        False,
        4.0,
        r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z].*[A-Z])",
    ),
)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|x{5}|123456"
)


class SecretScan:
    """Scan ``docs`` for secrets once and materialize the findings.

    ``owner`` and ``repository`` name the columns that identify a document's origin. A value is an ``example`` if it
    appears under at least ``example_owners`` owners and in at least ``example_repositories`` repositories. Otherwise
    it is ``weak`` if it looks like a dummy value, and ``live`` if not.

    Null texts are treated as empty. Null owners count as one owner, and each owner's null repositories count as one
    repository. Duplicate rows get the same findings without inflating the counts, and rows with a null id are
    scanned normally. An empty table has no findings.
    """

    def __init__(
        self,
        docs: DataFrame,
        owner: str = "source",
        repository: str = "doc_id",
        example_owners: int = 3,
        example_repositories: int = 5,
    ) -> None:
        def build() -> DataFrame:
            matches = materialize_to_parquet(
                _find_matches(docs, owner, repository), "secret-candidates"
            )
            is_example = (col("n_owners") >= example_owners) & (
                col("n_repositories") >= example_repositories
            )
            return _build_findings(matches, is_example)

        self._docs = docs
        self._found = materialize_with_cleanup(docs.sparkSession, "secrets", build)

    def report(self) -> DataFrame:
        """Return each row's ``doc_id`` and its ``findings``, sorted by start offset, then :data:`SECRET_TYPES` order.

        Each finding has the ``start`` and ``end`` of the secret value in code points, ``kind``, ``certain``,
        ``status``, ``n_owners``, ``n_repositories`` and ``match_start``, the offset of the full regex match.
        """
        doc_keys = select_id_and_text(self._docs).select(
            "doc_id", row_key().alias("key")
        )
        return doc_keys.join(self._found, "key", "left").selectExpr(
            "doc_id", "coalesce(findings, array()) AS findings"
        )

    def redact(self, mask: str = "<SECRET>") -> DataFrame:
        """Return all rows with each finding in ``text`` replaced by ``mask``. Overlapping findings are merged first."""
        characters = split("text", "")
        return rewrite_texts(
            self._docs,
            self._found,
            "covered",
            lambda spans: replace_spans(characters, spans, mask),
        )


def _find_matches(docs: DataFrame, owner: str, repository: str) -> DataFrame:
    """Return one row per regex match. ``advance`` is its end offset relative to the end of the previous match."""

    def extract_matches(secret_type: SecretType) -> Column:
        text = col("text")
        pattern = lit(secret_type.pattern)
        parts = arrays_zip(
            split(text, secret_type.pattern).alias("gap"),
            regexp_extract_all(text, pattern, 0).alias("whole"),
            regexp_extract_all(text, pattern, secret_type.group).alias("value"),
        )
        return when(text.rlike(secret_type.pattern), parts)

    id_cols = [
        row_key().alias("key"),
        col(owner).alias("owner"),
        col(repository).alias("repository"),
    ]
    matches_by_type = docs.select(
        inline(
            array(
                struct(
                    *id_cols, array(*map(extract_matches, SECRET_TYPES)).alias("kinds")
                )
            )
        )
    )
    matches_by_type = matches_by_type.selectExpr(
        "key", "owner", "repository", "posexplode(kinds) AS (rank, parts)"
    )
    value = col("part.value")
    is_plausible = (
        (entropy(value) >= _get_secret_type_field("min_entropy"))
        & rlike(value, _get_secret_type_field("needs"))
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )
    return (
        matches_by_type.select("*", posexplode("parts").alias("number", "part"))
        .filter(value.isNotNull())
        .select(
            *("key", "owner", "repository", "rank", "number"),
            (length("part.gap") + length("part.whole")).alias("advance"),
            length("part.whole").alias("match_length"),
            length(value).alias("length"),
            unhex(sha2(value, 256)).alias("digest"),
            is_plausible.alias("plausible"),
        )
    )


def _build_findings(matches: DataFrame, is_example: Column) -> DataFrame:
    meets_min_length = col("length") >= _get_secret_type_field("min_length")
    by_owner = (
        matches.filter(meets_min_length)
        .select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
    )
    owner_counts = (
        by_owner.count()
        .groupBy("digest")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "rank").orderBy("number"))
        .cast("int")
    )
    spans_df = (
        matches.drop("owner", "repository")
        .distinct()
        .withColumn("end", end)
        .filter(meets_min_length)
    )
    classified_df = lookup(
        spans_df,
        owner_counts,
        ["digest"],
        "inner",
        matches.selectExpr("digest", "1 AS count"),
    ).withColumns(
        {
            "start": col("end") - col("length"),
            "match_start": col("end") - col("match_length"),
            "kind": _get_secret_type_field("name"),
            "certain": _get_secret_type_field("certain"),
            "status": when(is_example, "example")
            .when(col("plausible"), "live")
            .otherwise("weak"),
        }
    )
    finding = struct(
        "start",
        "rank",
        "end",
        "kind",
        "certain",
        "status",
        "n_owners",
        "n_repositories",
        "match_start",
    )
    findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("rank")
    )
    return merge_spans(
        classified_df.filter("certain OR status = 'live'"),
        "key",
        "covered",
        findings.alias("findings"),
    )


def _get_secret_type_field(field: str) -> Column:
    return lit([getattr(secret_type, field) for secret_type in SECRET_TYPES])[
        col("rank")
    ]
