"""Detect secrets in text, using a trigram index to prefilter the documents each regex scans."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tickerlake.llm.tables import select_with_valid_id
from tickerlake.llm.trigrams import build_index, candidates, build_trigram_query

REDACTED = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    A match is reported only if its last capture group (or the whole match, if no group matched)
    has at least `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield (kind, start, end) for leftmost non-overlapping matches that meet `min_length`."""
        for match in re.finditer(self.pattern, text):
            if len(match[match.lastindex or 0]) >= self.min_length:
                yield self.kind, *match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Rules for the documented formats of common credentials.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]|-(?!----))*+-----END [A-Z ]+-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_[A-Za-z0-9_]{22,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?a)(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?ai)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], REDACTED]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def search_index(index_df: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each indexed row as `doc`, with its `spans` and `redacted` text (null if no match).

    Spark merges the posting lists for each rule, and the regex runs only on the resulting
    candidates. A rule with no required trigrams falls back to a full scan.
    """

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment, candidates_by_rule in zip(batch["docs"], batch["candidates"]):
                raw_texts = (
                    segment.values.field("text").fill_null("").cast(pa.large_binary())
                )
                texts = [
                    text.decode(errors="replace") for text in raw_texts.to_pylist()
                ]
                doc_spans = [[] for _ in texts]
                for rule, doc_indices in zip(rules, candidates_by_rule.as_py()):
                    for doc_idx in doc_indices:
                        doc_spans[doc_idx] += rule.spans(texts[doc_idx])
                doc_spans = [
                    sorted(spans, key=lambda span: span[1]) for spans in doc_spans
                ]
                redacted = [
                    _redact(*pair) if pair[1] else None
                    for pair in zip(texts, doc_spans)
                ]
                columns = [
                    segment.values,
                    pa.array(doc_spans, _SPANS_TYPE),
                    pa.array(redacted, pa.string()),
                ]
                yield pa.record_batch(columns, ["doc", "spans", "redacted"])

    candidate_lists = F.array(
        *(candidates(build_trigram_query(rule.pattern)) for rule in rules)
    )
    schema = (
        StructType()
        .add("doc", index_df.schema["docs"].dataType.elementType)
        .add("spans", from_arrow_type(_SPANS_TYPE))
        .add("redacted", "string")
    )
    return index_df.select("docs", candidate_lists.alias("candidates")).mapInArrow(
        verify_candidates, schema
    )


def find_secrets(
    docs_df: DataFrame, rules: Sequence[Rule] = RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Detect and redact secrets, returning `doc`, `spans` and `clean_text` for each row.

    `doc` is a struct of the id, the text and the passthrough columns listed in `carry`. Each span
    has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Spans are sorted
    by start, then by rule. Spans of different kinds may overlap, in which case `clean_text`
    replaces the merged range with a single marker. Null and empty texts have no spans and are
    returned unchanged. Duplicate rows are preserved.
    """
    query_trigrams = set().union(
        *(build_trigram_query(rule.pattern).trigrams() for rule in rules)
    )
    scanned_df = search_index(
        build_index(select_with_valid_id(docs_df, "text", *carry), query_trigrams),
        rules,
    )
    return scanned_df.selectExpr(
        "doc", "spans", "coalesce(redacted, doc.text) AS clean_text"
    )


def filter_spans_by_kind(*kinds: str) -> Column:
    """Filter the `spans` array to the given kinds."""
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    parts = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(parts, ",")
