"""Listing extraction: saved result pages to one row per listing card.

All field extraction happens in one distributed pass over the page table:
``mapInArrow`` parses each page once and emits every card with its six
texts. A task turns one page at a time into Python text and hands its cards on
in small batches, so its memory doesn't grow with the number of pages. Only ``page_id``, ``scrape_date`` and ``html`` enter the Python stage,
so Spark prunes the other page columns at the scan.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake import schemas
from rentlake.functions import html_cards
from rentlake.functions.html_cards import DEFAULT_SELECTORS, CardSelectors
from rentlake.functions.parsing import weekday_monday0

# Ship the parser by value so executors need not have this package installed.
cloudpickle.register_pickle_by_value(html_cards)

CARD_SCHEMA = "page_id bigint, scrape_date date, card_index int, " + schemas.ddl(schemas.BRONZE_TEXT)


#: Cards that a task holds before it hands them on; those of one page stay together.
CARDS_PER_BATCH = 2000


def _cards_of_pages(selectors: CardSelectors):
    parse, most = html_cards.parse_cards, CARDS_PER_BATCH
    names = list(schemas.CARD_TEXT_COLUMNS)

    def run(batches):
        for batch in batches:
            html, row, position, cards = batch.column("html"), [], [], []
            for i in range(len(batch)):
                found = parse(html[i].as_py(), selectors)
                row += [i] * len(found)
                position += range(len(found))
                cards += found
                if cards and (len(cards) >= most or i == len(batch) - 1):
                    of_page = [batch.column(c).take(pa.array(row)) for c in ("page_id", "scrape_date")]
                    texts = [pa.array(values, pa.string()) for values in zip(*cards)]
                    yield pa.RecordBatch.from_arrays([*of_page, pa.array(position, pa.int32()), *texts],
                                                     names=["page_id", "scrape_date", "card_index", *names])
                    row, position, cards = [], [], []
        pa.default_memory_pool().release_unused()

    return run


def _texts_of_pages(selectors: CardSelectors):
    parse, most = html_cards.parse_cards, CARDS_PER_BATCH
    names = list(schemas.CARD_TEXT_COLUMNS)

    def run(batches):
        for batch in batches:
            html, first, held, pages = batch.column("html"), 0, 0, []
            for i in range(len(batch)):
                pages.append(parse(html[i].as_py(), selectors))
                held += len(pages[-1])
                if held >= most or i == len(batch) - 1:
                    of_page = [batch.column(c).slice(first, len(pages)) for c in ("page_id", "scrape_date")]
                    texts = [pa.array([[card[n] for card in page] for page in pages], pa.list_(pa.string())) for n in range(len(names))]
                    yield pa.RecordBatch.from_arrays([*of_page, *texts], names=["page_id", "scrape_date", *names])
                    first, held, pages = i + 1, 0, []
        pa.default_memory_pool().release_unused()

    return run


def _card_counts(selectors: CardSelectors):
    count = html_cards.count_cards

    def run(batches):
        for batch in batches:
            html = batch.column("html")
            cards = pa.array([count(html[i].as_py(), selectors) for i in range(len(batch))], pa.int32())
            kept = [name for name in batch.schema.names if name != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), cards], names=[*kept, "cards"])
        pa.default_memory_pool().release_unused()

    return run


def extract_cards(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """One row per listing card: page_id, scrape_date, card_index and six texts.

    Pages with NULL html or no card give no rows. Cards keep their document
    order in ``card_index``; equal cards are all kept and an empty card gives
    six ''. No text is NULL.
    """
    slim = pages.select("page_id", "scrape_date", "html")
    return slim.mapInArrow(_cards_of_pages(selectors), CARD_SCHEMA)


def page_cards(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """One row per page with its cards' texts in six arrays, empty for a page without cards.

    For jobs that drop pages after comparing them with others: the texts are a small part
    of a page, so its HTML need not be shuffled. ``cards_of`` gives the bronze rows.
    """
    arrays = ", ".join(f"{c} array<string>" for c in schemas.CARD_TEXT_COLUMNS)
    return pages.select("page_id", "scrape_date", "html").mapInArrow(
        _texts_of_pages(selectors), f"page_id bigint, scrape_date date, {arrays}")


def cards_of(parsed: DataFrame) -> DataFrame:
    """Bronze rows of the pages from ``page_cards``."""
    cards = parsed.select("scrape_date", "page_id", F.posexplode(F.arrays_zip(*schemas.CARD_TEXT_COLUMNS)).alias("card_index", "card"))
    return cards.select("scrape_date", "page_id", "card_index", "card.*")


def card_explode(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """The cards of every page, identified by page and position."""
    return extract_cards(pages, selectors).select("page_id", "scrape_date", "card_index")


def extract_field(pages: DataFrame, field: str,
                  selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """One text field of every card, keyed by (page_id, card_index)."""
    if field not in schemas.CARD_TEXT_COLUMNS:
        raise ValueError(f"unknown card field {field!r}")
    return extract_cards(pages, selectors).select("page_id", "card_index", field)


def bronze_rows(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Every card of every page as a bronze row (scrape_date, page_id, card_index, six texts)."""
    return extract_cards(pages, selectors).select([f.name for f in schemas.BRONZE.fields])


def with_card_counts(pages: DataFrame, selectors: CardSelectors = DEFAULT_SELECTORS) -> DataFrame:
    """Each page row without its html but with ``cards``, its number of listing cards."""
    out_fields = [f for f in pages.schema.fields if f.name != "html"]
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    return pages.mapInArrow(_card_counts(selectors), out_schema + ", cards int")


def window_first_page(run_date: Column) -> Column:
    """First page of a run date's window: ten pages per weekday, Monday from 0."""
    return weekday_monday0(run_date) * 10


def in_page_window(page_number: Column, run_date: Column, width: int = 10) -> Column:
    first = window_first_page(run_date)
    return (page_number >= first) & (page_number < first + width)


def page_window(pages: DataFrame, run_date: dt.date | str, width: int = 10) -> DataFrame:
    """Fetches of ``run_date`` whose page falls in that weekday's window.

    Weekday w (Monday 0) selects pages 10w to 10w + 9. Every fetch of such a
    page is kept, whatever its status. The bounds depend only on run_date,
    and both predicates reach the Parquet scan as pushed filters.
    """
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    first = day.weekday() * width
    return pages.where(
        (F.col("scrape_date") == F.lit(day))
        & (F.col("page_number") >= first)
        & (F.col("page_number") <= first + width - 1)
    )


def batch_guard(batch: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Fail with ``ValueError`` if an extraction batch has no row; else return it."""
    if batch.isEmpty():
        raise ValueError(f"no listing card was extracted for run date {run_date}; nothing written")
    return batch
