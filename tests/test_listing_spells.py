"""Spells of being listed, against plain-Python loops, in any order of arrival."""

import collections
import datetime
import os
import random

import pytest
from joblake.sources import tables
from joblake.streaming import listings

GAP = datetime.timedelta(days=7)
START = datetime.datetime(2026, 1, 1, 23, 30)


def resolve(href):
    return None if href is None else "https:" + href if href.startswith("//") else \
        "https://emplois.example" + href if href.startswith("/") else href


def found(df):
    rows = df.collect()
    out = {(r.url, r.first_seen): (r.last_seen, r.days_listed, r.keywords, r.ended) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(scope="module")
def made_up(spark, sf001_pages):
    """Pages made up for this test: the cards of real ones, fetched at random times over three months."""
    draw, pages = random.Random(5), []
    cards = [p.html for p in sf001_pages if p.http_status == 200 and p.html][:6]
    for i in range(60):
        at = START + draw.choice([datetime.timedelta(days=draw.randrange(90)), GAP * draw.randrange(12)])
        pages.append((i, draw.choice(["java", "data", None]), 1, draw.choice([at, at, at, None]), draw.choice([200, 200, 200, 503]),
                      draw.choice([*cards, *cards, None])))
    pages += pages[:3]  # repeated rows
    pages.append((99, "data", 1, START + datetime.timedelta(days=200), 404, None))
    return spark.createDataFrame(pages, listings.PAGE_SCHEMA).cache()


@pytest.fixture(scope="module")
def sf001_pages(spark, data_dir):
    return tables.listing_pages(spark, os.path.join(data_dir, "sf0.01")).collect()


def test_no_pages(spark, scratch):
    assert listings.listing_spells(spark, scratch).count() == 0
    folder = os.path.join(scratch, "pages")
    spark.createDataFrame([], listings.PAGE_SCHEMA).write.parquet(folder)
    assert listings.stream_listing_spells(spark, folder, os.path.join(scratch, "state")).count() == 0
