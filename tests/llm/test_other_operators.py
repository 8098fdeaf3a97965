"""Operators on vectors, URLs and archives against brute force, on small tables with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokestar.llm.components import connected_components
from spokestar.llm.fixity import locate_damage, warc_records
from spokestar.llm.lattice_dedup import e8_roots, link_near_vectors, nearest_e8
from spokestar.llm.top_products import top_products
from spokestar.llm.url_filter import judge_urls


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(6, 15)] + [(3, 3), (None, 4), (70, 71), (71, 70)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(20, 61), 20), **dict.fromkeys(range(5, 15), 5), 70: 70, 71: 70}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nearest_lattice_point():
    roots = e8_roots()
    assert roots.shape == (240, 8) and np.allclose((roots ** 2).sum(axis=1), 2)
    points = np.random.default_rng(1).normal(size=(500, 8)) * 3
    near = nearest_e8(points)
    distance = ((points - near) ** 2).sum(axis=1)
    assert (distance <= 1 + 1e-9).all()
    assert (((points[:, None] - near[:, None] - roots) ** 2).sum(axis=2) >= distance[:, None] - 1e-9).all()


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters around common directions, copies, and vectors that can't be compared."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    rows = [(centres[i % 12] * (1 + i % 4) + random.normal(size=16) * (0.1 + 0.02 * (i % 12))).tolist() for i in range(300)]
    rows += [rows[0]] * 30 + [[0.0] * 16, None, [], [1.0] * 15 + [None], [math.nan] * 16, [math.inf] + [0.0] * 15, [1.0, 2.0]]
    return spark.createDataFrame([(i, row, 1, "x", 2.0) for i, row in enumerate(rows)],
                                 "vec_id long, embedding array<double>, id int, block string, norm double").repartition(3)


def comparable(vectors) -> dict[int, np.ndarray]:
    return {row[0]: np.array(row[1]) for row in vectors.collect()
            if row[1] and len(row[1]) == 16 and all(x is not None and math.isfinite(x) for x in row[1])}


def test_best_products_equal_brute_force(vectors):
    whole = {i: np.floor(256 * v).astype(int) for i, v in comparable(vectors).items()}
    expected = set()
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    found = top_products(vectors, F.col("vec_id") % 20 == 0).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert top_products(vectors.where("vec_id = 0"), F.lit(True)).count() == 0


def test_near_vectors_are_linked(vectors):
    units = {i: v / np.linalg.norm(v) for i, v in comparable(vectors).items() if v.any()}
    ids = np.array(list(units))
    near = np.array(list(units.values())) @ np.array(list(units.values())).T >= 0.95
    links = dict(zip(ids.tolist(), (near.sum(axis=1) - 1).tolist()))
    found = {row["vec_id"]: row for row in link_near_vectors(vectors).collect()}
    assert len(found) == vectors.count()
    assert all(found[i]["n_links"] <= n for i, n in links.items())
    assert sum(row["n_links"] for row in found.values()) >= 0.97 * sum(links.values())
    assert all(row["n_links"] == 0 and row["kept"] for i, row in found.items() if i not in units)
    assert all(row["component_id"] <= i and row["kept"] == (row["component_id"] == i) for i, row in found.items())
    assert link_near_vectors(vectors.where("false")).count() == 0


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://notexample.com/de/1#x": ("notexample.com", "/de/1", None, None),
        "x://www.example.com/de/1": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "http://site.org/fr/a/b": ("site.org", "/fr/a/b", "org/fr/", "allow"),
        "http://site.net": ("site.net", "", None, None),
        "http://site.net?a=/": ("site.net", "", None, None),
        "no scheme": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, url, "h", "p") for i, url in enumerate([*urls, None])], "page_id long, url string, host string, path string")
    found = judge_urls(pages).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, [*urls.values(), urls[None]], strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")
    assert judge_urls(pages.where("false")).count() == 0


def test_url_classifier_learns_hosts(spark):
    pages = spark.createDataFrame([(i, f"http://{kind}{i}.example.com/en/{i}") for i in range(60) for kind in ("casino", "library")],
                                  "page_id long, url string")
    labelled = spark.createDataFrame([(f"{kind}{i}.example.com", f"/en/{i}", verdict) for i in range(100, 160)
                                      for kind, verdict in (("casino", "block"), ("library", "allow"))], "host string, path string, verdict string")
    found = judge_urls(pages, labelled=labelled).collect()
    assert all((row["verdict"] == "block") == row["host"].startswith("casino") for row in found)


def test_damage_is_located(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "é" * (i * 37 % 900)) for i in range(300)] + [(300, None, None)],
                                  "page_id long, url string, html string")
    records = warc_records(pages, file_pages=50)
    rows = records.orderBy("file", "offset").collect()
    assert all(b["offset"] == a["offset"] + len(a["record"].encode()) for a, b in zip(rows, rows[1:]) if a["file"] == b["file"])
    replica = spark.createDataFrame(
        [row for i, row in enumerate(rows) if i not in (7, 120)] + [("new.warc", 0, "x")], records.schema
    ).withColumn("record", F.when((F.col("file") == rows[200]["file"]) & (F.col("offset") == rows[200]["offset"]), None).otherwise(F.col("record")))
    expected = {(rows[7]["file"], rows[7]["offset"], "missing"), (rows[120]["file"], rows[120]["offset"], "missing"),
                (rows[200]["file"], rows[200]["offset"], "changed"), ("new.warc", 0, "unexpected")}
    assert {tuple(row) for row in locate_damage(records, replica).collect()} == expected
    assert locate_damage(records, records).count() == 0
    assert locate_damage(records.where("false"), records.where("false")).count() == 0
