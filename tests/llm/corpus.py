"""Builders for small test corpora. All texts in these tests are synthetic."""

import random

from pyspark.sql.functions import create_map, lit

from tests.rows import make_df
from tillwright.schemas import LONG, STRING, build_schema

DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
PAGES_SCHEMA = build_schema(page_id=LONG, url=STRING, html=STRING)

SYLLABLES = {
    "aa": "ta ke mi no su ra hi yo".split(),
    "bb": "sch ung ver pf eit ber üch".split(),
    "cc": "ción ña que llo rre ado".split(),
}


def prose(seed, num_words, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_document(doc_id, text, lang=None, source="web"):
    return doc_id, text, lang, source, text and len(text) or 0


def documents(spark, rows, num_partitions=3):
    return make_df(
        spark, DOCUMENTS_SCHEMA, [make_document(*row) for row in rows]
    ).repartition(num_partitions)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's temporary or output columns, plus a dotted name and a map column."""
    extra_columns = {name: lit("mine") for name in (*names, "dotted.name")}
    return df.withColumns({**extra_columns, "settings": create_map(lit("a"), lit(1))})


def brute_force_components(ids, is_linked):
    """Map each id to the minimum id in its connected component, using brute-force traversal."""
    components = {}
    for start in sorted(ids):
        frontier = {start} - components.keys()
        while frontier:
            node = frontier.pop()
            components[node] = start
            frontier |= {
                other
                for other in ids
                if other not in components and is_linked(node, other)
            }
    return components
