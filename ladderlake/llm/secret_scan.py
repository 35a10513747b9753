"""Secret scanning with corpus-wide ownership frequency.

Known shapes (assigned passwords and tokens, access key ids, long hexadecimal strings) are
found per document. Beyond them, any long token that mixes letters and digits and looks random
is a candidate; how many documents and owners share its hash over the whole corpus tells a
widely copied example (documentation keys, test fixtures) from a credential, which few hold,
even if its document was copied a few times. Only the latter are reported as ``owned`` spans.

Everything is DataFrame functions: the scan stays in the JVM, candidates are counted with
map-side combining, and no text is shuffled.

Defined results: a null text is an empty one; repeated rows get equal results; an owner
that is null counts as one owner of its own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.llm.common import boxed, row_key
from ladderlake.session import cut_lineage

#: Patterns of the known shapes, in reporting order, and the least length of what must match.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ASSIGN_VALUE = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: A long token that holds at least one letter and one digit.
CANDIDATE = r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
#: Pairs of letters that make up most of ordinary words, but a fifth of random letters.
COMMON_PAIRS = (r"(?i)(?=a[cdilmnrstu]|b[elo]|c[aehilot]|d[eio]|e[acdefilmnoprstuxz]|f[io]|g[ae]|h[aeiot]|"
                r"i[acefmnost]|ja|ke|l[aeiloy]|m[aei]|n[acdegilost]|o[bdfimnrstu]|p[aefr]|qu|r[aeiorst]|"
                r"s[cehistu]|t[aehiorstz]|u[elnrstx]|v[aei]|w[hi]|zu)")
#: A value that more owners or more documents hold is a widely copied example.
MAX_OWNERS = 5
MAX_DOCUMENTS = 100

KINDS = ["assign", "access", "hex", "owned"]
SPANS = "array<struct<start: int, kind_no: int, end: int, value: string>>"


def _located(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost, non-overlapping matches with code point offsets.

    The pieces between the matches and the matches themselves alternate, so running sums of
    their lengths are the offsets.
    """
    no = KINDS.index(kind)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        span = F.struct(begin.alias("start"), F.lit(no).alias("kind_no"), end.alias("end"),
                        pair["hit"].alias("value"))
        last = pair["hit"].isNull()
        return F.struct(F.when(last, begin).otherwise(end).alias("at"),
                        F.when(last, acc["spans"]).otherwise(
                            F.concat(acc["spans"], F.array(span))).alias("spans"))

    found = F.aggregate(pairs, start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def looks_random(value: Column) -> Column:
    """Whether a token is no slug, path or number: few of its letters stand as they do in words."""
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    common = count(COMMON_PAIRS)
    varied = (count("[A-Za-z]") >= 3) & (F.size(F.array_distinct(F.split(value, ""))) >= 6)
    return varied & ((common * 2 <= count("(?=[A-Za-z]{2})"))
                     | ((count("[0-9](?=[A-Za-z])") >= 3) & (common * 4 <= F.length(value))))


def find_spans(docs: DataFrame, text: str, owner: str, id_col: str,
               max_owners: int = MAX_OWNERS, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(row_key, id, spans) per document: known shapes plus owner-specific candidates.

    ``spans`` is sorted by start, then kind. ``live`` marks values that at most
    ``max_owners`` owners and ``max_documents`` documents hold. A candidate is kept only if it is
    live, looks random and no known shape of the document overlaps it; known shapes always stay.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    secret = F.when(F.col("s.kind_no") == 0, F.regexp_extract("s.value", ASSIGN, 2)).otherwise(F.col("s.value"))
    assigned = F.filter(_located(body, ASSIGN, "assign"), lambda s: F.length(
        F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGN_VALUE)
    found = docs.select(
        row_key(id_col, text).alias("row_key"), F.col(id_col).alias("id"),
        F.col(owner).alias("owner"),
        F.concat(assigned, _located(body, ACCESS, "access"),
                 _located(body, HEX, "hex")).alias("known"),
        _located(body, CANDIDATE, "owned").alias("candidates"))
    spans = F.concat("known", F.filter("candidates", lambda c: looks_random(c["value"]) & ~F.exists(
        "known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"]))))
    found = cut_lineage(found.select("row_key", "id", "owner", spans.alias("spans")))

    each = cut_lineage(found.select("row_key", "owner", F.explode("spans").alias("s"))
                       .select("row_key", "owner", "s.start", "s.kind_no", "s.end",
                               F.sha2(secret, 256).alias("hash")).distinct())
    live = each.groupBy("hash").agg(
        ((F.count_distinct(F.struct("owner")) <= max_owners)
         & (F.count_distinct("row_key") <= max_documents)).alias("live"))
    kept = (each.join(live, "hash").where((F.col("kind_no") < KINDS.index("owned")) | F.col("live"))
            .groupBy("row_key")
            .agg(F.array_sort(F.collect_set(F.struct("start", "kind_no", "end", "live"))).alias("spans")))
    none = F.array().cast("array<struct<start: int, kind_no: int, end: int, live: boolean>>")
    return (found.drop("spans").join(kept, "row_key", "left")
            .select("row_key", "id", F.coalesce("spans", none).alias("spans")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", owner: str = "source", id_col: str = "doc_id",
           marker: str = "[SECRET]", length: str = "n_chars") -> DataFrame:
    """The same documents with every secret span replaced by ``marker``.

    A column named ``length`` follows the new text.

    Only documents with spans are matched to their rows; the others pass unchanged.
    """
    hits = (find_spans(docs, text, owner, id_col).where(F.size("spans") > 0)
            .groupBy("row_key").agg(F.first("spans").alias("_spans")))
    start, body = F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), F.col("row")[text]

    def step(acc: Column, s: Column) -> Column:
        inside = s["start"] < acc["at"]
        kept = body.substr(acc["at"] + 1, s["start"] - acc["at"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(inside, acc["out"]).otherwise(
                            F.concat(acc["out"], kept, F.lit(marker))).alias("out"))

    clean = F.aggregate("_spans", start, step, lambda acc: F.concat(
        acc["out"], body.substr(acc["at"] + 1, F.length(body))))
    joined = boxed(docs, row_key=row_key(id_col, text)).join(hits, "row_key", "left")
    joined = joined.select("row", "_spans", F.when(F.col("_spans").isNull(), body).otherwise(clean).alias("clean"))
    new = {text: F.col("clean"), length: F.when(F.col("_spans").isNull(), F.col("row")[length]).otherwise(F.length("clean"))
           if length in docs.columns else None}
    return joined.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
