"""Generate a synthetic catalog of schema-valid edge cases. All text is deliberately corrupted.

Each large table is skewed: a third of its rows repeat one title. IDs include negative, clustered
and widely spaced values, natural keys are duplicated, some names are substrings of others, and text
contains wildcards, combining accents, tabs and characters outside the Basic Multilingual Plane.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta

from starreel import schema
from tests.support.tables import title

ROWS = 3600

DIRECTORS = ["Ana Ramos", "Ram", "A", "Íñigo Paz", "Inigo Paz", "Жанна Ли", "50% Crew"]
DIRECTORS += ["A_a", "x\\y", "Unknown", "unknówn", ""]
DIRECTORS += ["Zoe\u0308 Lee", "Zoë Lee", *(f"Crew {n}" for n in range(90))]
COUNTRIES = [
    "Spain",
    "SPÁIN",
    "India",
    "Indiara",
    "United States",
    "united kingdom",
    "Japan",
]
COUNTRIES += ["Niger", "Nigeria", "Unknown", "", " ", "Côte d'Or", "\tChad", "星島"]
GENRES = ["Sagas", "Serial Sagas", "Crónicas", "cronicas", "Song & Dance"]
GENRES += ["", "unknown", "a.*", "🎬"]
TYPES = ["Movie"] * 12 + ["TV Show"] * 6 + ["MÓVIE", "tv show", "Movie ", "", "Short"]
RATINGS = ["TV-MA", "tv-ma", "R", "PG", "PG ", "TV-Y", "G", "UR", "ur", "", " "] * 3
RATINGS += ["74 min", "74 MÍN", "r" * 20, "r" * 21]
DURATIONS = [
    "89 min",
    "90 min",
    "120 MIN",
    "121min",
    " 95 mín",
    "about 95 min",
    "95",
    "",
    "0 min",
]
DURATIONS += ["2 Seasons", "1 Season", "-5 min", "\t80 min", "007 min"]
DURATIONS += ["3000000000 min", "9" * 5 + "m" * 46]
DATES = [
    "March 4, 2019",
    " march 04, 2019 ",
    "JULY 15, 2020",
    "February 29, 2020",
    "May 1, 1500",
]
DATES += [
    "February 29, 2019",
    "Mar 4, 2019",
    "March 4,2019",
    "March 4, 19",
    "March 004, 2019",
    "",
]
DATES += [
    "  ",
    "2019-03-04",
    "March 4, 2019\n",
    "\tMarch 4, 2019",
    "March 0, 2019",
    "June 9, 2031",
]
TITLES = ["Río Rojo", "RIO ROJO", "Rio Roja", "Rio Rojos", "io Rojo", "Río Rojo ", ""]
TITLES += ["Luz", "Luza", "Luzan", "Luzam", "Cine 🎬", "Cine 星", 'Say "Hi", Bo']
TITLES += ["aaaaa", "aaaaaa", "é" * 250, "t" * 251]
DESCRIPTIONS = ["x", "X", "", "a, b", 'one\n"two"', "café", "CAFE", "long " * 400]
YEARS = [1894, 1895, 1999, 2018, 2018, 2018, 2019, 2026, 2027, 0, -40]
FILE_NAMES = ["b.csv", "B.csv", "a b+c%20.csv", "_hidden.csv"]
FILE_NAMES += ["año=1/x*.csv", "a.csv", "a.csv.gz", ""]

HOT_TITLE = {name: title(0)[name] for name in schema.SOURCE_COLUMNS}


class EdgeCaseGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        """Return shuffled unique IDs clustered near zero, block boundaries and extreme values."""
        starts = (-(2**45), -count, 2**14 - count, 2**39 - count, 2**61)
        candidates = {start + offset for start in starts for offset in range(2 * count)}
        return self.sample(sorted(candidates), count)

    def nullable(self, value, null_rate: float = 0.03):
        return None if self.random() < null_rate else value

    def cell(self, names: list[str]) -> str:
        count = self.choice([1, 1, 1, 1, 1, 1, 2, 2, 3]) if self.random() < 0.99 else 25
        delimited = self.choice([", ", ", ", ",", " , "]).join(
            self.choices(names, k=count)
        )
        return self.choice(
            ["{}"] * 12 + [" {}", "{} ", ", {}", "{},", " ,, , {}"]
        ).format(delimited)

    def title_text(self) -> str:
        return (
            self.choice(TITLES)
            if self.random() < 0.4
            else f"Part {self.randrange(400)}"
        )

    def source_row(self) -> dict:
        if self.random() < 1 / 3:
            return {**HOT_TITLE, "rating": self.choice(["PG"] * 6 + ["pg", "R"])}
        values = {
            "show_id": self.choice(
                ["s{}"] * 20 + ["S{}", "ś{}", "s{} ", "", "s" * 20 + "{}"]
            ),
            "type": self.choice(TYPES),
            "title": self.title_text(),
            "director": self.cell(DIRECTORS[: self.choice([14, 200])]),
            "country": self.cell(COUNTRIES),
            "date_added": self.choice(DATES),
            "release_year": self.choice(YEARS),
            "rating": self.choice(RATINGS),
            "duration": self.choice(DURATIONS),
            "listed_in": self.cell(GENRES),
            "description": self.choice(DESCRIPTIONS),
        }
        values["show_id"] = values["show_id"].format(self.randrange(ROWS // 2))
        return {name: self.nullable(value) for name, value in values.items()}

    def feed(self) -> list[dict]:
        records = []
        for feed_id in self.ids(ROWS):
            received_at = datetime(2025, 3, 8) + timedelta(
                minutes=20 * self.randrange(300)
            )
            delay = timedelta(hours=self.choice([0, 1, 24, 24.01, 900]))
            records.append(
                {
                    **self.source_row(),
                    "feed_id": feed_id,
                    "delivery_id": self.choice(
                        [7, self.randrange(900), self.randrange(900)]
                    ),
                    "received_at": received_at,
                    "exported_at": self.nullable(received_at - delay, 0.1),
                }
            )
        return records + self.choices(records, k=100) + records[:1] * 50

    def content(self) -> list[tuple]:
        rows = []
        for key in self.ids(ROWS // 3):
            row = self.source_row()
            required = [
                row[name] or "" for name in ("show_id", "type", "title", "rating")
            ]
            rows.append((key, *required, row["duration"], row["description"]))
        return rows

    def names(self, names: list[str], count: int, max_length: int) -> list[tuple]:
        values = names[:20] + [self.cell(names)[:max_length] for _ in range(count)]
        return list(zip(self.ids(len(values)), values))

    def dates(self) -> list[tuple]:
        days = [date(2017, 11, 1) + timedelta(self.randrange(900)) for _ in range(40)]
        days += days[:3] + [date(2019, 3, 4)] * 2
        return [
            (
                key,
                day,
                day.year,
                day.month,
                f"{day:%B}",
                (day.month + 2) // 3,
                f"{day:%A}",
            )
            for key, day in zip(self.ids(len(days)), days)
        ]

    def pointer(self, dimension_rows: list[tuple]) -> int:
        return self.choice(dimension_rows)[0] if self.random() < 0.98 else 10**6

    def export_lines(self) -> list[tuple]:
        columns = schema.SOURCE_COLUMNS
        layouts = [columns] * 5 + [
            [*columns[:4], "cast", *columns[4:], "title"],
            columns[-2::-1],
        ]
        lines = []
        for name, layout in zip(FILE_NAMES, [*layouts, columns]):
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            records = [[self.choice([column, column.upper()]) for column in layout]]
            for _ in range({"b.csv": 1200, "a.csv": 0}.get(name, 120)):
                row = {**self.source_row(), "cast": "Bo, Li"}
                year = self.choice(
                    [row["release_year"]] * 20 + ["n/a", "", "2.5", 2**31]
                )
                fields = [
                    {**row, "release_year": year}[column] for column in layout
                ] + ["", "x"]
                num_fields = self.choice([len(layout)] * 30 + [2, 7, 10, 20])
                records.append(
                    ["\\N" if value is None else value for value in fields[:num_fields]]
                )
            lines += [
                (index, name, csv_line(record, quoting))
                for index, record in enumerate(records)
            ]
        line_ids = sorted(self.ids(len(lines)))
        return [
            (line_id, name, text)
            for line_id, (_, name, text) in zip(line_ids, sorted(lines))
        ]


def csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def generate_edge_case_tables(seed: int) -> dict:
    generator = EdgeCaseGenerator(seed)
    dimensions = {
        schema.CONTENT: generator.content(),
        schema.DIRECTORS: generator.names(DIRECTORS, 160, 150),
        schema.COUNTRIES: generator.names(COUNTRIES, 80, 100),
        schema.GENRES: generator.names(GENRES, 50, 100),
        schema.DATES: generator.dates(),
    }
    facts = []
    for fact_id in generator.ids(ROWS):
        content_id, director_id, *other_ids = (
            generator.pointer(rows) for rows in dimensions.values()
        )
        listing = (
            content_id,
            generator.nullable(director_id, 0.3),
            generator.choice(YEARS),
        )
        if generator.random() < 1 / 3:
            listing = (
                dimensions[schema.CONTENT][0][0],
                dimensions[schema.DIRECTORS][0][0],
                2018,
            )
        facts.append(
            (fact_id, *listing[:2], *map(generator.nullable, other_ids), listing[2])
        )
    requests = []
    for request_id in generator.ids(60):
        foreign_keys = [
            generator.nullable(generator.pointer(rows), 0.7)
            for rows in dimensions.values()
        ]
        requests.append((request_id, datetime(2025, 1, 1), *foreign_keys))
    return {
        **dimensions,
        schema.FACTS: facts,
        schema.STAGING: [
            {"src_ord": key, **generator.source_row()} for key in generator.ids(ROWS)
        ],
        schema.FEED: generator.feed(),
        schema.EXPORT_LINES: generator.export_lines(),
        schema.REMOVAL_REQUESTS: [
            *requests,
            (10**7, datetime(2025, 1, 1), *[10**6] * 5),
        ],
    }
