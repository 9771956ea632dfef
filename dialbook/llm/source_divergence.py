"""How far the words of each source differ from those of the other sources of its language.

Identical texts of a language are collapsed first, with the number of copies that each
source holds, so that every distinct text is taken apart once and its terms are added
up as often as it occurs.  This leaves a sparse table of counts per source and term.

The divergence of two sources is a sum over all kept terms.  It is put together from
three parts, so that terms missing from a source cost nothing: each source against the
other one as if that had no term at all, both ways round, from the numbers of terms per
count; and a correction for the terms that both have.  Every sum is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialbook.llm.near_duplicates import whole_groups
from dialbook.session import run_folder
from dialbook.sources.sinks import table_materialize

LEAST_DOCUMENTS, TOP_TERMS = 3, 200
# Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
# Bytes of a term stay, with A to Z in lower case; all other bytes become blanks.
TERM_BYTES = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
# Bytes taken apart at once, and counts held before they are passed on.
PIECE, HELD_COUNTS = 1 << 22, 500_000


def pieces(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists that do not grow with the text."""
    data = text.encode("utf-8", "replace").translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE)
        end = len(data) if end < 0 else end
        yield data[start:end].split(b" ")
        start = end


def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents per language, source and term, from distinct texts with their copies.

    Counters are kept apart by the number of copies, which multiplies them in the end.
    """
    held: dict[tuple[str, str, int], tuple[Counter, Counter]] = {}

    def passed_on() -> Iterator[pd.DataFrame]:
        for (lang, source, copies), (occurrences, documents) in held.items():
            del occurrences[b""], documents[b""]
            if not occurrences:
                continue
            yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in occurrences],
                                "count": np.fromiter(occurrences.values(), np.int64, len(occurrences)) * copies,
                                "documents": np.array([documents[t] for t in occurrences], np.int64) * copies})
        held.clear()

    size = 0
    for batch in batches:
        for lang, text, sources, copies in zip(batch["lang"], batch["text"], batch["sources"], batch["copies"]):
            counters = [held.setdefault((lang, source, int(n)), (Counter(), Counter()))
                        for source, n in zip(sources, copies)]
            distinct: set[bytes] = set()
            for terms in pieces(text):
                distinct.update(terms)
                for occurrences, _ in counters:
                    occurrences.update(terms)
            for _, documents in counters:
                before = len(documents)
                documents.update(distinct)
                size += len(documents) - before
            if size > HELD_COUNTS:
                yield from passed_on()
                size = 0
    yield from passed_on()


def distinct_texts(documents: DataFrame) -> DataFrame:
    """Each language's distinct texts, with the sources that hold them and their numbers of copies."""
    documents = documents.withColumn("digest", F.md5("text"))
    copies = (documents.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
              .groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("held"))
              .select("lang", "digest", F.col("held.source").alias("sources"), F.col("held.n").alias("copies")))
    return documents.groupBy("lang", "digest").agg(F.first("text").alias("text")).join(copies, ["lang", "digest"])


def share(count: str, total: str) -> Column:
    """Parts that a term with this count has of a total over all terms, each count raised by one."""
    return F.expr(f"1 + ({PARTS}BD * ({count} + 1)) div greatest({total} + vocabulary, 1)")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def correct_common_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What terms that two sources share add to the distances found as if either lacked them."""
    away = lambda p, q: (p - q) ** 2 // q
    for rows in whole_groups(batches, ["lang", "term"]):
        key = rows.groupby(["lang", "term"], sort=False).ngroup().to_numpy()
        langs, lang = np.unique(rows["lang"], return_inverse=True)
        names, source = np.unique(rows["source"], return_inverse=True)
        p, none = rows["p"].to_numpy(), rows["p_none"].to_numpy()
        here, sums = np.arange(len(key)), {}
        for apart in range(1, len(key)):
            here = here[here + apart < len(key)]
            here = here[key[here] == key[here + apart]]
            if not len(here):
                break
            for a, b in ((here, here + apart), (here + apart, here)):
                more = away(p[a], p[b]) - away(p[a], none[b]) - away(none[a], p[b]) + away(none[a], none[b])
                pair, at = np.unique((lang[a] * len(names) + source[a]) * len(names) + source[b], return_inverse=True)
                total = np.zeros(len(pair), np.int64)
                np.add.at(total, at, more)
                for code, value in zip(pair.tolist(), total.tolist()):
                    sums[code] = sums.get(code, 0) + value
        if sums:
            code = np.fromiter(sums, np.int64, len(sums))
            yield pd.DataFrame({"lang": langs[code // len(names) ** 2], "source": names[code // len(names) % len(names)],
                                "other": names[code % len(names)], "value": list(sums.values())})


def source_divergence(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS,
                      top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by the terms of their documents (text, lang, source).

    A term is a run of letters or characters beyond ASCII, with A to Z in lower case.  A
    language's vocabulary are the terms in at least ``least_documents`` of its documents.
    Every source has of each of these terms a share, in billionths, of its occurrences plus
    one each; p is the source's share and q what it is compared to.  Returns, per lang and
    source, two parts of rows (item, value, rank):

    * ``pair``: every other source of the language, by (p - q)^2 / q summed over the vocabulary;
    * ``term``: the ``top_terms`` terms more frequent in the source than in its whole language,
      by the same measure.

    Null texts, languages and sources count as empty ones.  Repeated rows count as often as
    they occur.  A language without vocabulary has distances of 0 and no terms; an only
    source has no pairs.  Ties go to the item that sorts first.  Other columns are ignored.
    """
    keep = lambda df, purpose: table_materialize(df, run_folder(documents.sparkSession, f"divergence-{purpose}"))
    documents = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                   for c in ("lang", "source", "text")])
    counted = distinct_texts(documents).select("lang", "text", "sources", "copies").mapInPandas(
        count_terms, "lang string, source string, term string, count long, documents long")
    # dealt by term once: tasks have added up their own counts, so a frequent term is a row per task and source
    of_term = Window.partitionBy("lang", "term")
    counts = keep(counted.repartition("lang", "term").groupBy("lang", "source", "term")
                  .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
                  .withColumns({"lang_count": F.sum("count").over(of_term), "in": F.sum("documents").over(of_term)})
                  .where(F.col("in") >= least_documents).drop("in", "documents"), "counts")

    # one row per source of a language, with the share of a term that it lacks
    size = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("present"))
    whole = counts.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_distinct("term").alias("vocabulary"))
    groups = keep(documents.select("lang", "source").distinct().join(size, ["lang", "source"], "left")
                  .join(whole, "lang", "left").fillna(0).withColumn("p_none", share("0", "total")), "sources")
    counts = counts.join(groups, ["lang", "source"]).withColumn("p", share("count", "total"))

    terms = (counts.withColumn("q", share("lang_count", "lang_total")).where("p > q")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                     distance("p", "q").alias("value")))

    # terms per count; those that a source lacks are counted once for a pair, not from both sides
    per_count = (counts.groupBy("lang", "source", "p").agg(F.count("*").alias("here"))
                 .withColumn("there", F.col("here"))
                 .unionByName(groups.select("lang", "source", F.col("p_none").alias("p"),
                                            F.expr("vocabulary - present").alias("here"), F.expr("-present").alias("there"))))
    others = groups.select("lang", F.col("source").alias("other"), F.col("p_none").alias("q"))
    one_sided = (per_count.join(others, "lang").where("source <> other")
                 .groupBy("lang", "source", "other").agg(F.sum(F.col("here") * distance("p", "q")).alias("here"),
                                                         F.sum(F.col("there") * distance("q", "p")).alias("there")))
    common = (counts.select("lang", "term", "source", "p", "p_none").repartition("lang", "term")
              .sortWithinPartitions("lang", "term")
              .mapInPandas(correct_common_terms, "lang string, source string, other string, value long"))
    pairs = (one_sided.select("lang", "source", "other", F.col("here").alias("value"))
             .unionByName(one_sided.select("lang", F.col("other").alias("source"), F.col("source").alias("other"),
                                           F.col("there").alias("value")))
             .unionByName(common).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value"))

    in_order = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return (terms.withColumn("rank", in_order).where(F.col("rank") <= top_terms)
            .unionByName(pairs.withColumn("rank", in_order)))
