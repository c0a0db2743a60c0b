"""Generate small synthetic input tables with the edge cases their schemas allow, or empty versions of them."""

import csv
import io
import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from pollmood import schemas
from pollmood.queries.inputs import COMMUNITIES
from pollmood.sources.csv_files import APPROVAL_CSV, COMMENTS_CSV, POSTS_CSV
from tests.support import LEXICON, make_arrow_table, parse_utc

WORDS = [word for word, _, _ in LEXICON] + [
    "GOOD",
    "Isn’t",
    "NAÏVE",
    "farm",
    "BILLboard",
    "plain",
    "выборы",
    "None",
]
SEPARATORS = [
    " ",
    " ",
    ", ",
    ". ",
    "! ",
    "?",
    "...",
    "\n",
    "\r\n",
    "\r",
    ' "',
    "\\",
    " 🙂 ",
    "_2",
    "\t",
    "\\N",
]
TOPICS = ["farm bill", "Farm Bill", "café/50%=x", ""]
FILE_NAMES = [
    "_draft.csv",
    ".csv",
    "50%41 [1]:x.csv",
    "copy.csv.bak",
    "old/x.csv",
    "k=v/x.csv",
    "X.CSV",
]
SUBREDDITS = [*COMMUNITIES, "CivicPorch", "DocksideVoices"]

# Year boundaries, a 53-week year, era transitions, the study period boundaries and a leap day.
TIMESTAMPS = [
    parse_utc(day)
    for day in "2017-01-16 2020-12-21 2020-12-28 2021-01-01 2021-01-04 2021-01-11 2021-01-18 2024-02-29 2024-12-30 "
    "2025-01-01 2025-01-13 2025-01-20 2025-03-16 2025-04-16".split()
]
RUN_TIMESTAMPS = [
    parse_utc("2021-01-01"),
    parse_utc("2024-12-31 23:59:59"),
    parse_utc("2025-01-01"),
    parse_utc("2025-09-28 03:00"),
]
DATE_STRINGS = [
    "12/1/2/021",
    "12/4/2021",
    "12/28/2020",
    " 01/02/2021 ",
    "2021-01-12",
    "JAN 5, 2021",
    "feb 29, 2021",
]
INVALID_DATE_STRINGS = [
    "",
    "TBD",
    "1/2/21",
    "2021-1-2",
    "13/1/2021",
    "001/2/2021",
    "January 5, 2021",
    "2021-01-02\n",
    None,
]


class _RecordGenerator(random.Random):
    def sometimes(self, value):
        return None if self.random() < 0.07 else value

    def text(self):
        return self.sometimes(
            "".join(
                self.choice(WORDS) + self.choice(SEPARATORS)
                for _ in range(self.randrange(9))
            )
        )

    def moment(self):
        hours = self.choice([0, 0, 6, 12, -1, self.randrange(-400, 400)])
        return self.sometimes(
            self.choice(TIMESTAMPS)
            + timedelta(hours=hours, seconds=self.choice([0, 0, 1, -1]))
        )

    def run(self):
        return {
            "search_query": self.choice(TOPICS),
            "collected_at": self.choice(RUN_TIMESTAMPS),
        }

    def common(self):
        return {
            "author": self.sometimes(self.choice(["None", "none", *"abcdefgh"])),
            "created_utc": self.moment(),
            "score": self.sometimes(self.choice([-3, 0, 1, 1, 3, 900])),
            "permalink": self.sometimes("/r/x"),
        }

    def post(self, index):
        return self.common() | {
            "post_id": f"p{index}",
            "subreddit": (
                SUBREDDITS[index % 8]
                if self.random() < 0.9
                else self.choice(SUBREDDITS)
            ),
            "title": self.choice([self.text(), "Farm bill"]),
            "upvote_ratio": self.sometimes(0.5),
            "num_comments": self.choice([None, -1, 0, 2, 50]),
            "url": self.sometimes(""),
            "is_self": self.choice([True, False, None]),
            "selftext": self.text(),
        }

    def comment(self):
        index = self.randrange(500)
        parent_index = self.choice(
            [index - 1, index - 1, index - 1, index + 2, index, 7]
        )
        return self.common() | {
            "post_id": self.sometimes(
                f"p{self.choice([0, self.randrange(34), self.randrange(34)])}"
            ),
            "comment_id": self.sometimes(f"c{index}"),
            "body": self.text(),
            "parent_id": self.sometimes(
                self.choice(["t3_p0", "c1", *[f"t1_c{parent_index}"] * 6])
            ),
            "is_root": self.sometimes(True),
            "depth": self.sometimes(self.randrange(3)),
        }

    def percentages(self):
        return {
            name: self.sometimes(self.randrange(300, 600) / 10)
            for name in schemas.PERCENTAGE_COLUMNS
        }

    def poll_day(self):
        base_date = self.choice(
            [date(2009, 1, 1), *(timestamp.date() for timestamp in TIMESTAMPS)]
        )
        poll_date = base_date + timedelta(self.randrange(-9, 19))
        return {
            "poll_date": poll_date,
            "party": self.choice("DDDRRd"),
            **self.percentages(),
        }

    def period(self):
        return [self.choice(DATE_STRINGS * 4 + INVALID_DATE_STRINGS) for _ in range(2)]

    def nodes(self, depth):
        def make_node():
            record = self.comment() | {"kind": self.choice(["comment"] * 8 + ["more"])}
            record["created_utc"] = self.choice(
                [1.7e9, 1_600_000_000] * 5 + ["1700000000", True, None]
            )
            record["replies"] = self.choice(
                [self.nodes(depth + 1)] * 5 + [None, "", {"kind": "comment"}]
            )
            return {
                name: value for name, value in record.items() if self.random() > 0.03
            }

        return [make_node() for _ in range(self.randrange(4 if depth < 3 else 2))]

    def page(self):
        headers = self.sample(
            [
                "Start Date",
                "End Date",
                "Approving",
                "Approving",
                "Disapproving",
                "Unsure/NoData",
            ],
            6,
        )
        lines = ["".join(f"<TH scope=col><b>{header}</b> </TH>" for header in headers)]
        for _ in range(self.randrange(6)):
            date_cells = dict(
                zip(("Start Date", "End Date"), self.period(), strict=True)
            )
            cell_values = [
                "41",
                "\n 42.5&nbsp;",
                "n/a",
                "",
                "4e1",
                "41%",
                "&amp;lt; &copy;",
                "<i>4</i>0",
            ]
            row = [
                date_cells.get(header, self.choice(cell_values)) or ""
                for header in [*headers, "surplus"]
            ]
            lines.append(
                "".join(f"<td>{cell}</td>" for cell in row[: self.choice([3, 6, 6, 7])])
            )
        body = "".join(f"<tr>{line}</tr>\n" for line in lines)
        invalid_pages = [
            None,
            "<p>gone</p>",
            f"<table>{body}",
            f"<table>{body}<tr><td COLSPAN=2>x</td></tr></table>",
        ]
        return self.choice(
            [f"<Table><thead>{body}</TABLE><table><tr><td rowspan=2></td></tr></table>"]
            * 12
            + invalid_pages
        )

    def file(self, layout, make_record):
        buffer = io.StringIO()
        newline = self.choice(["\n", "\r\n"])
        buffer.write(
            self.choice(["", "", "\ufeff", "\ufeff", "\n"]) + layout.header + newline
        )
        for _ in range(self.randrange(40)):
            record = make_record()
            fields = [record[name] for name in layout.schema.names]
            fields = [
                value.strftime("%F %T") if hasattr(value, "hour") else value
                for value in fields
            ]
            if self.random() < 0.1:
                fields[self.randrange(len(fields))] = self.choice(
                    ["hidden", " 7", "1.5", "NaN", "2021-02-30", "yes"]
                )
            csv.writer(buffer, lineterminator=newline).writerow(
                self.choice([fields] * 18 + [fields[:-1], [*fields, ""]])
            )
            buffer.write(self.choice([""] * 9 + [newline]))
        return buffer.getvalue().removesuffix(self.choice(["", newline]))


def _generate_records(seed: int) -> dict[str, list]:
    gen = _RecordGenerator(seed)
    posts = [gen.post(gen.randrange(32)) | gen.run() for _ in range(90)]
    comments = [gen.comment() | gen.run() for _ in range(1200)]
    poll_days = [gen.poll_day() for _ in range(250)]
    archive = [gen.post(i) for i in range(120)]
    threads = [json.dumps(gen.nodes(0)) for _ in range(110)]
    malformed_threads = [
        None,
        "",
        "null",
        "{}",
        "[1, []]",
        threads[0][:-1],
        threads[1] + "x",
    ]
    files = {
        "comments/empty.csv": "",
        "posts/swapped.csv": gen.file(COMMENTS_CSV, gen.comment),
        "readme.csv": "x",
    }
    factories = {
        POSTS_CSV: lambda: gen.post(gen.randrange(32)),
        COMMENTS_CSV: gen.comment,
        APPROVAL_CSV: gen.poll_day,
    }
    for layout, make_record in factories.items():
        timestamped_names = [
            f"{query}_{layout.folder}_20250{day}_101500.csv"
            for query, day in [("a b+c", 131), ("é", 231)]
        ]
        for name in timestamped_names + FILE_NAMES:
            files[f"{layout.folder}/{name}"] = gen.file(layout, make_record)
    return {
        "forum_posts": posts + posts[:9],
        "forum_comments": comments + comments[:60],
        "approval_days": poll_days + poll_days[:20],
        "archive_posts": [
            p | {"created_utc": p["created_utc"] and p["created_utc"].timestamp()}
            for p in archive
        ],
        "archive_threads": [
            (f"p{i}", text) for i, text in enumerate(threads + malformed_threads)
        ],
        "search_requests": [
            (
                i,
                gen.choice(
                    ["farm bill", " BILL\tfarm ", "naÏve", "a", "a", "a", " ", None]
                ),
                gen.sometimes(
                    gen.choices([*SUBREDDITS, None, "nowhere"], k=gen.randrange(9))
                ),
                gen.choice([None, None, -1, 0, 3, 10**12]),
                gen.choice([None, None, -1, 0, 2]),
                gen.choice(
                    [None] * 8 + ["hour", "day", "week", "month", "year", "all", "Year"]
                ),
                gen.choice([None] * 8 + ["2021-01-01", "2021-01-01", "2021-1-1", ""]),
                gen.choice([None] * 5 + ["2025-01-20", "2025-01-20", "2025-02-30"]),
                gen.choice(
                    [
                        parse_utc("2025-04-16"),
                        parse_utc("2024-03-31"),
                        parse_utc("2025-02-28"),
                    ]
                ),
            )
            for i in range(60)
        ],
        "export_files": [
            (name, gen.choice([parse_utc("2020-06-01"), *RUN_TIMESTAMPS]), text)
            for name, text in files.items()
        ],
        "poll_pages": [
            (i, gen.choice("abc"), "https://polls.example", gen.page())
            for i in range(40)
        ],
        "poll_rows": [
            (i, gen.choice("abc"), *gen.period(), *gen.percentages().values())
            for i in range(120)
        ],
        "poll_terms": [("a", "D"), ("b", "R"), ("C", "R")],
        "sentiment_lexicon": LEXICON,
    }


def write_tables(folder: Path, seed: int = 1, empty: bool = False) -> str:
    for name, records in _generate_records(seed).items():
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], [] if empty else records),
            folder / f"{name}.parquet",
        )
    return str(folder)
