"""Small test warehouses. All reviews, including the malformed ones, are synthetic."""

import random
from dataclasses import astuple
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from review_aspects import FILM_ASPECTS

_ID = pa.int64()
_TEXT = pa.string()
_MOMENT = pa.timestamp("us", "UTC")
_COLUMNS = {
    "review_lines": {"film_id": _ID, "received_at": _MOMENT, "value": _TEXT},
    "film_reviews": {
        "review_id": _ID,
        "film_id": _ID,
        "reviewer_id": _ID,
        "score": pa.int32(),
        "review_time": _MOMENT,
        "comment": _TEXT,
        "received_at": _MOMENT,
    },
    "films": {
        "film_id": _ID,
        "title": _TEXT,
        "genres": pa.list_(_TEXT),
        "release_date": pa.date32(),
    },
    "tagged_clauses": {"clause_id": _ID, "clause": _TEXT, "aspect_id": _ID},
    "aspects": {"aspect_id": _ID, "aspect": _TEXT, "label": _TEXT, "parent_id": _ID},
    "aspect_terms": {"aspect_id": _ID, "term": _TEXT},
    "dictionary_files": {"path": _TEXT, "content": _TEXT},
    "polarity_terms": {"term": _TEXT, "polarity": _TEXT},
    "negation_terms": {"term": _TEXT},
}


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(_COLUMNS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_warehouse(folder: Path, **tables: list[tuple]) -> str:
    """Write Parquet tables. `aspects` defaults to the standard taxonomy, all others to empty."""
    tables.setdefault("aspects", [astuple(aspect) for aspect in FILM_ASPECTS.aspects])
    for table_name in _COLUMNS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def july_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2016, 7, 1, hour, tzinfo=UTC) + timedelta(days=day - 1)


# IDs are sparse and unordered, and one parent aspect has no leaves.
_ASPECTS = [
    (40, "music", "音乐", 30),
    (30, "audiovisual", "视听", None),
    (31, "picture", "画面 [3D+]", 30),
    (-2, "characters", "角色", None),
    (7, "male_lead", "男主角", -2),
    (5_000_000_000, "supporting", "配角", -2),
    (8, "female_lead", "女主角", -2),
    (9, "villain", "反派", None),
]
_TERMS = {
    40: ["配乐", "配乐", "BGM", "ｏｓｔ", "哈哈", "好，听", "a,b", "悬念"],
    31: [
        "3D",
        "2.5D",
        " 特效",
        "(完)",
        "^_^",
        "😂",
        "𠮷野",
        "悬念",
        "cliche\u0301",
        None,
    ],
    7: ["男主", "男主角", "男主角演技", "主角", "帅", "aa", "aba"],
    5_000_000_000: ["配角", "", "角演", "\\d"],
    8: ["从未出现"],
    9: ["坏人"],
    30: ["视听"],
    99: ["字幕"],
}
_OTHER_WORDS = (
    "bgm ＢＧＭ OST ３Ｄ 2x5D 特效 cliché 哈哈哈哈哈 aaaaa ababa 精彩 糟糕 上头 不精彩 周末路过 "
    "😭 \u200b \ufeff \" ' \\ %"
).split(" ") + [" ", "\t", "\u2028", "\x00"]
# Non-dictionary words that co-occur with a leaf aspect, plus second-order co-occurrences.
_COOCCURRING_PHRASES = [
    "配乐听着",
    "听着",
    "听着悦耳",
    "悦耳",
    "悦耳动心",
    "动心",
    "帅气十足",
    "十足",
    "十足悦耳",
]
_SCORE_TEXTS = [*map(str, range(11))] * 4
_SCORE_TEXTS += ["08", "99", "100", "-1", "+7", "6.5", "", " 8", "８", "8\u2028"]
_TIMES = [
    "T16-7-4",
    "T16-06-30",
    "T16-4-1",
    "T15-12-31",
    "T16-1-1",
    "T16-2-29",
    "T15-2-29",
]
_TIMES += [
    "T16-13-1",
    "T16-0-0",
    "2016-07-04",
    "",
    "T16-7-4 ",
    "T16-7-4\u2028",
    "T１6-7-4",
]
_MALFORMED_LINES = [
    "",
    ",",
    ",,,",
    ",,,,a",
    "id,score,time,comment",
    "1,8",
    "1,8,t,",
    "1,8,t,,帅",
    " ",
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, overlapping terms, special characters and a hot film key."""
    rng = random.Random(7)
    words = [
        term
        for terms in _TERMS.values()
        for term in terms
        if term and term != "从未出现"
    ]
    words += _OTHER_WORDS + _COOCCURRING_PHRASES * 3

    def make_clause() -> str:
        sampled_words = rng.choices(words, k=rng.choice([1, 1, 2]))
        return "".join(sampled_words) + rng.choice(["", *"xyzuvw12345"])

    def make_comment() -> str:
        if rng.random() < 0.2:
            return rng.choice(["男主角好帅", "一般", "", " ", "。"])
        num_clauses = 150 if rng.random() < 0.005 else rng.randint(1, 4)
        return "".join(
            make_clause() + rng.choice("，，，。！？；,!?; ")
            for _ in range(num_clauses)
        )

    def make_film_id() -> int | None:
        return rng.choice([1] * 7 + [None, -4, *range(2, 14)])

    def make_timestamp() -> datetime:
        return july_timestamp(rng.randint(-6, 6), rng.choice([0, 0, 17, 23]))

    def make_raw_line() -> str:
        if rng.random() < 0.05:
            return rng.choice(_MALFORMED_LINES)
        fields = [
            rng.choice(["", "1", "01", "x"]),
            rng.choice(_SCORE_TEXTS),
            rng.choice(_TIMES),
        ]
        return ",".join([*fields, make_comment()]) + rng.choice(
            [""] * 20 + [",,", "\n1,2,t,帅", "\r"]
        )

    def make_review_row() -> tuple:
        score = rng.choice([*range(11)] * 3 + [None, None, -1, 99, 100])
        comment = rng.choice(
            [make_comment()] * 18 + [None, f"{make_comment()}\r\n{make_comment()}"]
        )
        review_time = None if rng.random() < 0.05 else make_timestamp()
        reviewer_id = rng.choice([None, *range(200)])
        return (
            rng.randint(-50, 600),
            make_film_id(),
            reviewer_id,
            score,
            review_time,
            comment,
            make_timestamp(),
        )

    line_rows = [
        (make_film_id(), make_timestamp(), make_raw_line()) for _ in range(900)
    ]
    review_rows = [make_review_row() for _ in range(1_200)]
    aspect_ids = [None, 7, 9, 31, 40, 99]
    return {
        "review_lines": line_rows + line_rows[:90],
        "film_reviews": review_rows + review_rows[:120],
        "films": [
            (1, "甲", ["喜剧", "喜剧", None, "动作"], date(2016, 6, 30)),
            (2, "乙", [], date(2016, 7, 8)),
            (3, "乙", None, None),
            (4, "丙", [None], date(2005, 1, 1)),
            (5, "丁", ["喜剧 ", ""], date(2016, 7, 1)),
            (77, "无人问津", ["科幻"], date(2016, 7, 1)),
        ],
        "tagged_clauses": [
            (
                clause_id,
                rng.choice([make_clause()] * 9 + [None, ""]),
                rng.choice(aspect_ids),
            )
            for clause_id in range(-20, 300)
        ],
        "aspects": _ASPECTS,
        "aspect_terms": [
            (aspect_id, term) for aspect_id, terms in _TERMS.items() for term in terms
        ],
        "dictionary_files": [
            ("视听/音乐.txt", "\ufeff配乐\r\nbgm\r\n\r\n\ufeff\r\n"),
            ("视听/画面 [3D+].txt", '特效\r特效\r"\r a,b'),
            ("角色/男主角.txt", "男主\n帅\n\u2028\n"),
            ("角色/配角.txt", ""),
            ("角色/女主角.txt", "\ufeff"),
            ("角色/角色.txt", "配角\n"),
            ("旧版/音乐.txt", "哈哈\n"),
            ("视听/音乐.txt.bak", "哈哈\n"),
        ],
        "polarity_terms": [
            *[(term, "positive") for term in ["精彩", "精彩", "上头", "帅", ""]],
            *[(term, "negative") for term in ["糟糕", "上头", "😭", None]],
        ],
        "negation_terms": [
            (term,) for term in ["不", "不", "毫不", "a", " ", "(完)", "", None]
        ],
    }
