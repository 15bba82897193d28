"""Extraction jobs on pages the tests build: round trip, windows, guards and stores."""

from __future__ import annotations

import datetime as dt
import html
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.operators import clean, extract
from rentlake.plans import extraction, imports
from rentlake.sources import bronze_store, layers

# Made-up listing texts, including awkward ones: entities, markup characters,
# non-breaking spaces, empty fields and very long values.
CARDS = [
    ("R$ 2.500/mês", "Total R$ 3.120", "Rua A, 10", "Centro, Cidade", "70 m²", "2", "1"),
    ("\n   R$ 1.050/mês\n ", "Sob consulta", "Av. B & C", "Vila <Nova>, Cidade", " 45 m2 ", "1 - 2", ""),
    ("", "", "", "Jardim, Cidade", "", "", "3"),
    ("R$ 9.999.999.999", "R$ 1.234,00", "Travessa " + "X" * 500, "Bairro, Cidade", " 50 - 70 m² ", "2.5", "2 quartos"),
]


def render_card(price, total, street, heading, floor, rooms, baths):
    parts = ['<div class="l-card l-card__content"><img src="x.jpg"><br>']
    if heading:
        parts.append('<section class="card__location">'
                     f'<h2 class="l-text card__address">{html.escape(heading)}</h2>')
        if street or price:
            parts.append(f'<p class="l-text card__street">{html.escape(street)}</p>')
        parts.append("</section>")
    if floor:
        parts.append(f'<p itemprop="floorSize">{html.escape(floor)}</p>')
    if rooms:
        parts.append(f'<p itemprop="numberOfRooms"><span>{html.escape(rooms)}</span></p>')
    if baths:
        parts.append(f'<p itemprop="numberOfBathroomsTotal">{html.escape(baths)}</p>')
    if price or total:
        parts.append('<div class="listing-price">'
                     f'<p class="l-text l-text--variant-heading-small">{html.escape(total)}</p>'
                     f'<p class="l-text l-text--variant-body-small">{html.escape(price)}</p></div>')
    parts.append("<!-- card end --></div>")
    return "".join(parts)


def expected_fields(price, total, street, heading, floor, rooms, baths):
    address = f"{street}, {heading}" if heading and (street or price) else ""
    return (price if (price or total) else "", total, address, floor.strip(), rooms.strip(), baths.strip())


def page_html(cards):
    body = "".join(render_card(*c) for c in cards)
    return f"<html><head><script>'l-card__content'</script></head><body>{body}</body></html>"


def pages_df(spark, rows):
    return spark.createDataFrame(
        [(pid, "u", num, day, dt.datetime(2024, 7, 1), status, body) for pid, num, day, status, body in rows],
        schemas.RESULT_PAGES,
    )


MON, TUE = dt.date(2024, 7, 1), dt.date(2024, 7, 2)


def test_round_trip_extraction(spark):
    pages = pages_df(spark, [(1, 0, MON, 200, page_html(CARDS)), (2, 1, MON, 200, page_html(CARDS[::-1])),
                             (3, 2, MON, None, None)])
    rows = extract.bronze_rows(pages).orderBy("page_id", "card_index").collect()
    want = [expected_fields(*c) for c in CARDS] + [expected_fields(*c) for c in CARDS[::-1]]
    assert [tuple(r)[3:] for r in rows] == want
    assert [(r.page_id, r.card_index) for r in rows] == [(1, i) for i in range(4)] + [(2, i) for i in range(4)]
    assert all(r.scrape_date == MON for r in rows)


def test_page_window_uses_the_run_date_weekday(spark):
    pages = pages_df(spark, [(1, 0, MON, 200, ""), (2, 9, MON, 429, ""), (3, 10, MON, 200, ""),
                             (4, 10, TUE, 200, ""), (5, 19, TUE, None, None), (6, 9, TUE, 200, "")])
    assert sorted(r.page_id for r in extract.page_window(pages, MON).collect()) == [1, 2]
    assert sorted(r.page_id for r in extract.page_window(pages, "2024-07-02").collect()) == [4, 5]
    sunday = dt.date(2024, 7, 7)
    assert dt.date.weekday(sunday) * 10 == 60


def test_pages_to_bronze_replaces_only_its_date(spark, tmp_store):
    store = f"{tmp_store}/bronze"
    older = spark.createDataFrame(
        [(MON, 99, 0) + ("old",) * 6, (TUE, 98, 0) + ("keep",) * 6], schemas.BRONZE)
    bronze_store.bronze_write(older, store)
    pages = pages_df(spark, [(1, 0, MON, 200, page_html(CARDS[:2])), (2, 0, MON, 200, page_html(CARDS[:1])),
                             (3, 15, MON, 200, page_html(CARDS))])
    got = sorted(map(tuple, extraction.pages_to_bronze(pages, MON, store).collect()))
    assert len(got) == 3
    again = extraction.pages_to_bronze(pages, MON, store)
    assert sorted(map(tuple, again.collect())) == got
    stored = bronze_store.bronze_scan(spark, store)
    assert stored.where(F.col("scrape_date") == TUE).collect()[0].price == "keep"
    assert stored.where(F.col("price") == "old").count() == 0


def test_empty_batch_fails_and_writes_nothing(spark, tmp_store):
    store = f"{tmp_store}/bronze"
    bronze_store.bronze_write(spark.createDataFrame([(MON, 99, 0) + ("old",) * 6], schemas.BRONZE), store)
    pages = pages_df(spark, [(1, 0, MON, 429, "<html>blocked</html>"), (2, 3, MON, None, None)])
    with pytest.raises(ValueError, match="2024-07-01"):
        extraction.pages_to_bronze(pages, MON, store)
    assert bronze_store.bronze_scan(spark, store).collect()[0].price == "old"
    with pytest.raises(ValueError):
        extract.batch_guard(extract.bronze_rows(pages), MON)


def test_backfill_is_repeatable_and_empties_dates_without_cards(spark, tmp_store):
    store = f"{tmp_store}/bronze"
    older = spark.createDataFrame(
        [(d, 99, 0) + ("old",) * 6 for d in (dt.date(2024, 6, 30), MON, TUE, dt.date(2024, 7, 3))],
        schemas.BRONZE)
    bronze_store.bronze_write(older, store)
    pages = pages_df(spark, [(1, 0, MON, 200, page_html(CARDS)), (2, 11, TUE, 200, "<html></html>"),
                             (3, 25, dt.date(2024, 7, 3), 200, page_html(CARDS[:1]))])
    empty = extraction.bronze_backfill(pages, MON, dt.date(2024, 7, 3), store)
    assert empty == [TUE]
    first = sorted(map(tuple, bronze_store.bronze_scan(spark, store).collect()))
    extraction.bronze_backfill(pages, MON, dt.date(2024, 7, 3), store)
    second = sorted(map(tuple, bronze_store.bronze_scan(spark, store).collect()))
    assert first == second
    days = {}
    for row in second:
        days[row[0]] = days.get(row[0], 0) + 1
    assert days == {dt.date(2024, 6, 30): 1, MON: 4, dt.date(2024, 7, 3): 1}


def test_fetch_report_and_coverage(spark):
    late = dt.datetime(2024, 7, 2, 0, 0, 0)
    pages = spark.createDataFrame([
        (1, "u", 0, MON, dt.datetime(2024, 7, 1, 1), 200, page_html(CARDS)),
        (2, "u", 1, MON, late, 200, "<html>no results</html>"),
        (3, "u", 2, MON, dt.datetime(2024, 7, 1, 2), 429, "slow down"),
        (4, "u", 3, MON, dt.datetime(2024, 7, 1, 2), 503, "down"),
        (5, "u", 4, MON, dt.datetime(2024, 7, 1, 2), None, None),
        (6, "u", 45, MON, dt.datetime(2024, 7, 1, 3), 200, page_html(CARDS[:1])),
    ], schemas.RESULT_PAGES)
    report = extraction.page_fetch_report(pages).collect()[0].asDict()
    assert report == {"scrape_date": MON, "fetches": 6, "ok": 2, "no_cards": 1, "blocked": 1,
                      "error": 1, "timeout": 1, "late": 1, "cards": 5}
    coverage = extraction.page_window_coverage(pages).collect()[0]
    assert coverage.window_first == 0 and coverage.pages_ok == 1
    assert coverage.missing_pages == list(range(1, 10)) and coverage.outside_fetches == 1


def test_html_folder_reads_whole_files_and_names(spark, tmp_store):
    import os

    root = f"{tmp_store}/saved"
    os.makedirs(f"{root}/2024-07-01")
    with open(f"{root}/2024-07-01/page_3_77.html", "w", encoding="utf-8") as out:
        out.write(page_html(CARDS).replace("><", ">\n<"))
    with open(f"{root}/2024-07-01/notes.html", "w", encoding="utf-8") as out:
        out.write(page_html(CARDS))
    rows = imports.html_folder_to_bronze(spark, root).orderBy("card_index").collect()
    assert len(rows) == 4
    assert {(r.scrape_date, r.page_id) for r in rows} == {(MON, 77)}


def test_nightly_refresh_stops_at_the_first_failed_stage(spark, tmp_store):
    import os

    from rentlake.plans.imports import nightly_refresh
    from rentlake.sources import layers

    root = tmp_store
    # Made-up older bronze rows and geocoder answers.
    older = spark.createDataFrame(
        [(dt.date(2024, 6, 30), 90 + i, 0, f"R$ {1000 + 37 * i}", f"R$ {1300 + 41 * i}",
          f"Rua {i}, Bairro {i % 2}, Cidade", f"{40 + i} m²", "2", "1") for i in range(30)],
        schemas.BRONZE)
    bronze_store.bronze_write(older, f"{root}/bronze")
    gazetteer = spark.createDataFrame(
        [(f"Rua {i}, Bairro {i % 2}, Cidade", 0, -23.5 - i / 1000, -46.6 + i / 1000, "x", "ROOFTOP",
          dt.datetime(2024, 1, 1)) for i in range(30)] +
        [("Rua A, 10, Centro, Cidade", 0, -23.51, -46.61, "x", "ROOFTOP", dt.datetime(2024, 1, 1))],
        schemas.GAZETTEER)
    pages = pages_df(spark, [(1, 0, MON, 200, page_html(CARDS)), (2, 12, TUE, 429, "blocked")])
    served = nightly_refresh(pages, gazetteer, MON, f"{root}/bronze", f"{root}/silver", f"{root}/gold",
                             database="nightly_test", table="listings")
    first = sorted(map(tuple, served.collect()))
    assert served.schema == schemas.SERVING and len(first) > 0
    layers_before = {d: sorted(os.listdir(f"{root}/{d}")) for d in ("silver", "gold")}
    with pytest.raises(ValueError, match="2024-07-02"):
        nightly_refresh(pages, gazetteer, TUE, f"{root}/bronze", f"{root}/silver", f"{root}/gold",
                        database="nightly_test", table="listings")
    assert {d: sorted(os.listdir(f"{root}/{d}")) for d in ("silver", "gold")} == layers_before
    assert sorted(map(tuple, spark.table("nightly_test.listings").collect())) == first
    stored = lambda: [sorted(map(str, scan(spark, f"{root}/{layer}").collect()))
                      for layer, scan in (("silver", layers.silver_scan), ("gold", layers.gold_scan))]
    before = stored()
    with pytest.raises(Exception):  # gold can't be built without coordinates
        nightly_refresh(pages, gazetteer.drop("latitude"), MON, f"{root}/bronze", f"{root}/silver", f"{root}/gold",
                        database="nightly_test", table="listings")
    assert before == stored() and all(before)
    again = nightly_refresh(pages, gazetteer, MON, f"{root}/bronze", f"{root}/silver", f"{root}/gold",
                            database="nightly_test", table="listings")
    assert sorted(map(tuple, again.collect())) == first


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_fetch_reports_account_for_every_fetch_and_card(spark, data_dir, folder_name):
    import os

    folder = os.path.join(data_dir, folder_name)
    report = extraction.page_fetch_report_from_tables(spark, folder)
    outcomes = F.col("ok") + F.col("no_cards") + F.col("blocked") + F.col("error") + F.col("timeout")
    assert report.where(outcomes != F.col("fetches")).count() == 0
    totals = report.agg(F.sum("fetches").alias("fetches"), F.sum("cards").alias("cards")).first()
    assert totals.fetches == spark.read.parquet(os.path.join(folder, "result_pages.parquet")).count()
    assert totals.cards == extraction.card_explode_from_tables(spark, folder).count()
    coverage = extraction.page_window_coverage_from_tables(spark, folder)
    assert coverage.where(F.col("pages_ok") + F.size("missing_pages") != 10).count() == 0
    assert coverage.count() == report.count()


def test_page_cards_hold_the_same_rows(spark):
    pages = pages_df(spark, [(1, 0, MON, 200, page_html(CARDS)), (2, 1, MON, None, None), (3, 1, TUE, 200, ""), (4, 1, TUE, 200, page_html(CARDS[2:]))])
    parsed = extract.page_cards(pages)
    assert parsed.count() == 4
    assert rows(extract.cards_of(parsed)) == rows(extract.bronze_rows(pages))


def test_late_pages_end_as_if_on_time(spark, tmp_store):
    """In any order, twice, or after a stop before silver: both stores equal a rebuild with all pages."""
    listing = lambda n: (f"R$ {n}", f"R$ {n + 100}", f"Rua {n}", "Centro, Cidade", "70 m²", "2", "1")
    on_time = [(1, 0, MON, 200, page_html([listing(1), listing(2)])), (2, 10, TUE, 200, page_html([listing(3)]))]
    late = [(3, 9, MON, 200, page_html([listing(2), listing(4)])), (4, 12, TUE, 200, page_html([listing(5), listing(5)])),
            (1, 0, MON, 200, page_html([listing(6)])), (5, 10, MON, 200, page_html([listing(7)])),  # stored already; outside Monday's window
            (6, 1, MON, None, None), (7, 2, MON, 200, "<html></html>"), (8, 20, TUE + dt.timedelta(days=1), 200, page_html([listing(8)]))]
    expected = rows(extract.bronze_rows(pages_df(spark, on_time + [late[0], late[1], late[6]])))
    for name, parts in {"once": [late], "reversed": [late[::-1]], "parts": [late[3:], late[:3], late]}.items():
        bronze, silver = f"{tmp_store}/{name}-bronze", f"{tmp_store}/{name}-silver"
        bronze_store.bronze_write(extract.bronze_rows(pages_df(spark, on_time)), bronze)
        layers.layer_overwrite(clean.silver(bronze_store.bronze_scan(spark, bronze)), silver)
        added = [r.price for part in parts for r in imports.late_pages_refresh(pages_df(spark, part), bronze, silver).collect()]
        assert sorted(added) == [4, 5, 8]
        assert rows(bronze_store.bronze_scan(spark, bronze)) == expected
        assert rows(layers.silver_scan(spark, silver)) == rows(clean.silver(bronze_store.bronze_scan(spark, bronze)))
        version = layers.current_version(spark, silver)
        assert imports.late_pages_refresh(pages_df(spark, late), bronze, silver).count() == 0
        assert layers.current_version(spark, silver) == version and rows(bronze_store.bronze_scan(spark, bronze)) == expected
    # Stopped after the cards were stored: silver is completed by the next run.
    bronze, silver = f"{tmp_store}/stopped-bronze", f"{tmp_store}/stopped-silver"
    bronze_store.bronze_write(extract.bronze_rows(pages_df(spark, on_time)), bronze)
    layers.layer_overwrite(clean.silver(bronze_store.bronze_scan(spark, bronze)), silver)
    bronze_store.bronze_append(extract.bronze_rows(pages_df(spark, [late[0]])), bronze)
    assert sorted(r.price for r in imports.late_pages_refresh(pages_df(spark, late), bronze, silver).collect()) == [4, 5, 8]
    assert rows(bronze_store.bronze_scan(spark, bronze)) == expected


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _many_pages(pages: int = 300) -> pa.RecordBatch:
    """Made-up pages of about 100 KB, with 20 cards each."""
    html = "<p>" + "text " * 20_000 + "</p>" + '<div class="l-card__content"><p itemprop="floorSize">50 m2</p></div>' * 20
    return pa.RecordBatch.from_pydict({"page_id": pa.array(range(pages), pa.int64()), "scrape_date": [dt.date(2024, 7, 1)] * pages,
                                       "html": [html] * pages})


def _python_mb(run, batch) -> tuple[float, list]:
    """Most memory that Python objects take while the batches come, and the rows of each batch."""
    tracemalloc.start()
    try:
        rows = [out.num_rows for out in run(iter([batch]))]
        return tracemalloc.get_traced_memory()[1] / 1e6, rows
    finally:
        tracemalloc.stop()


def test_parsing_holds_one_page_at_a_time():
    """Thirty megabytes of pages take a few as Python objects, and their cards come in small batches."""
    mb, rows = _python_mb(extract._cards_of_pages(extract.DEFAULT_SELECTORS), _many_pages())
    assert sum(rows) == 6000 and max(rows) < 3000
    assert mb < 10


def test_late_pages_are_parsed_one_at_a_time():
    mb, rows = _python_mb(extract._texts_of_pages(extract.DEFAULT_SELECTORS), _many_pages())
    assert sum(rows) == 300 and max(rows) < 150
    assert mb < 10
