"""Document fingerprints by spot signatures, with Spark's own functions only.

Common words are spread evenly over running text and rare in menus, tables and lists. Each one anchors a
signature: itself and the chain of the next content words. The set of a text's signatures is its
fingerprint; texts are alike as far as their sets overlap (Jaccard).

Sets whose sizes differ too much can't be alike. A search therefore deals the sets to classes of length,
compares neighbouring classes only, and there only sets that share one of their first signatures.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "be", "by", "as", "this", "are", "at", "from"),
    *("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "pour", "est", "qui", "par", "dans", "sur", "au"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf", "für", "ist", "nicht", "dem", "im", "ein"),
    *("el", "y", "los", "se", "del", "las", "por", "no", "con", "su", "una", "es", "para", "al", "lo"),
)
#: Text with few common words is anchored too: one content word in so many, picked by its hash, counts as an anchor.
PICKED_WORDS = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column, common_words: Sequence[str] = COMMON_WORDS, chain: int = 2) -> Column:
    """A text's signatures as sorted distinct hashes.

    Words are runs of letters, marks and digits, in lower case. A signature holds an anchor that stands
    before a content word, this word and the content words after it, ``chain`` in all or as many as there
    are. A text without any signature has one, its whole sequence of words. Null, empty and wordless
    texts have none.
    """
    none = F.array().cast("array<bigint>")

    def signatures(words: Column) -> Column:
        places = F.filter(F.transform(words, lambda w, at: F.when(~w.isin(*common_words), at)), lambda at: at.isNotNull())

        def chains(places: Column) -> Column:
            def signature(place: Column, k: Column) -> Column:
                before = F.get(words, place - 1)
                after_common_word = place - F.coalesce(F.get(places, k - 1), F.lit(-1)) > 1
                anchored = after_common_word | (F.pmod(F.xxhash64(before), F.lit(PICKED_WORDS)) == 0)
                return F.when(anchored & (place > 0), F.xxhash64(before, *(F.get(words, F.get(places, k + step)) for step in range(chain))))

            return F.filter(F.transform(places, signature), lambda x: x.isNotNull())

        whole = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(none)
        return _let(_let(places, chains), lambda found: F.when(F.size(found) > 0, F.sort_array(F.array_distinct(found))).otherwise(whole))

    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return _let(F.coalesce(words, F.array().cast("array<string>")), signatures)


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints; 0 where it stays below ``least``.

    Sets whose sizes rule ``least`` out aren't compared. Two empty sets are alike.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    found = F.when(a == b, 1.0).when(small < least * large, 0.0).otherwise(shared / (small + large - shared))
    return F.when(found >= least, found).otherwise(0.0)


def similar_documents(
    queries: DataFrame, docs: DataFrame, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """All pairs of a query and a document whose fingerprints are alike to ``least`` (over 0) or more.

    Returns ``query_id``, ``found_id`` and ``likeness``, one row for each pair of ids, with the highest
    likeness where ids repeat. Null ids count as ids; wordless texts are alike to nothing. Other
    columns are ignored. Each query is meant to have few partners: pairs that share one of their first
    signatures are all compared.
    """

    def sets(rows: DataFrame, name: str) -> DataFrame:
        marks = rows.select(F.col(id_column).alias(f"{name}_id"), fingerprint(F.col(text_column)).alias(f"{name}_set")).where(F.size(f"{name}_set") > 0)
        # Sets in reach of each other differ by one class at most.
        length_class = F.floor(F.log(F.size(f"{name}_set").cast("double")) / -math.log(least)) if least < 1 else F.size(f"{name}_set")
        return marks.withColumn(f"{name}_key", F.xxhash64(f"{name}_set")).withColumn("class", length_class.cast("long"))

    def first_signatures(rows: DataFrame, name: str) -> DataFrame:
        """Sets alike to ``least`` share one of so many first signatures."""
        size = F.size(f"{name}_set")
        first = size - F.ceil(size * least - 1e-9).cast("int") + 1
        return rows.select(f"{name}_id", f"{name}_key", "class", F.explode(F.slice(f"{name}_set", F.lit(1), first)).alias("signature"))

    asked, there = sets(queries, "query"), sets(docs, "found")
    reached = first_signatures(asked, "query").withColumn("class", F.explode(F.array(*(F.col("class") + k for k in (-1, 0, 1)))))
    pairs = reached.join(first_signatures(there, "found"), ["class", "signature"]).select("query_id", "query_key", "found_id", "found_key").distinct()

    def same(name: str, rows: DataFrame) -> Column:
        return pairs[f"{name}_id"].eqNullSafe(rows[f"{name}_id"]) & (pairs[f"{name}_key"] == rows[f"{name}_key"])

    compared = pairs.join(asked, same("query", asked)).join(there, same("found", there))
    return (
        compared.select(pairs["query_id"], pairs["found_id"], likeness(F.col("query_set"), F.col("found_set"), least).alias("likeness"))
        .where("likeness > 0")
        .groupBy("query_id", "found_id")
        .agg(F.max("likeness").alias("likeness"))
    )
