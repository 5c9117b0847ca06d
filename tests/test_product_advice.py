"""Catalog matches of typed descriptions and product lists for customers (made-up rows)."""

import random

from tests.fixtures import raw_frame
from tillsight.operators import matching, recommend
from tillsight.operators.cleaning import clean_sales


def pieces(text):
    text = " ".join(text.upper().split())
    return {text[i:i + 3] for i in range(max(1, len(text) - 2))} if text else set()


def test_matches_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["TEA", "CUP", "RED", "BLUE", "LARGE", "METAL", "SIGN", "CAFÉ", "\U0001F600", "BOX"]
    names = sorted({" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(120)})
    typed = {n[:i] + rng.choice("XÉ ") + n[i + 1:] for n in names for i in [rng.randrange(len(n))]}
    typed |= {n.lower().replace(" ", "  ") for n in names[::3]} | {"", " ", "T", "te", "note " * 500}
    sales = clean_sales(raw_frame(spark, [("1", "A", d, 1, "2023-01-05 10:00", 1.0, 1, None) for d in [*typed, None]]))
    catalog = spark.createDataFrame([(str(n), name) for n, name in enumerate([*names, "TE", ""])], "stock_code string, description string")
    found = {(r["description"], r["stock_code"]): r["similarity"] for r in matching.match_descriptions(sales, catalog).collect()}
    expected = {}
    for description in typed:
        for code, name in enumerate([*names, "TE", ""]):
            mine, theirs = pieces(description), pieces(name)
            if mine & theirs and len(mine & theirs) / len(mine | theirs) >= 0.6:
                expected[description, str(code)] = len(mine & theirs) / len(mine | theirs)
    assert found == expected and len(found) > 100


def test_lists_follow_the_tastes_of_customers(spark):
    """Two groups of customers buy from two halves of the catalog, one group being larger."""
    rng = random.Random(5)
    catalog = spark.createDataFrame([(f"P{n:02}", None, n != 39) for n in range(40)] + [("FEE", "service", True)],
                                    "stock_code string, category string, active boolean")
    lines = []
    for customer in range(90):
        own = range(0, 20) if customer % 3 else range(20, 40)
        lines += [("1", f"P{n:02}", None, 1, "2023-01-05 10:00", 1.0, customer, None) for n in rng.sample(own, 8)]
    lines.append(("2", "FEE", None, 1, "2023-01-05 10:00", 1.0, 2**40, None))
    sales, offer = clean_sales(raw_frame(spark, lines)), recommend.products_on_offer(catalog)
    customers = recommend.known_customers(sales, offer)
    lists = recommend.recommend_products(customers, offer).collect()
    bought = {(r["customer_id"], r["stock_code"]) for r in sales.collect()}
    assert len(lists) == 91 * 10 and {r["customer_id"] for r in lists} == {*range(90), 2**40}
    assert not {(r["customer_id"], r["stock_code"]) for r in lists} & bought
    assert not {"FEE", "P39"} & {r["stock_code"] for r in lists}
    fitting = [(r["stock_code"] < "P20") == (r["customer_id"] % 3 > 0) for r in lists if r["customer_id"] < 90]
    assert sum(fitting) > 0.9 * len(fitting)
    usual = [(r["stock_code"] < "P20") == (r["customer_id"] % 3 > 0)
             for r in recommend.best_sellers(customers, offer).collect() if r["customer_id"] < 90]
    assert sum(fitting) > sum(usual)
    empty = recommend.known_customers(clean_sales(raw_frame(spark, [])), offer)
    assert recommend.recommend_products(empty, offer).collect() == []
