"""A small dataset covering dirty data and edge cases. All records, including the corrupt ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow.parquet as pq

from citeweave.sources import tables
from tests.support import make_arrow_table

PAPER_COUNT = 70
CLASSIC = 3
BIBLIOGRAPHY = 40
SECOND_BIBLIOGRAPHY = 52
# Chosen so that the generated timestamps span a daylight saving time transition.
START_TIME = datetime(2024, 3, 8)


def write(folder, records):
    """Write one Parquet file per table and return the directory. Tables missing from ``records`` are written empty."""
    for name, schema in tables.SCHEMAS.items():
        pq.write_table(
            make_arrow_table(records.get(name, []), schema),
            tables.table_path(str(folder), name),
        )
    return str(folder)


def build_tables(seed=1):
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    edges = _generate_edges(rng)
    reference_lists = {
        paper: [dst for src, dst in edges if src == paper]
        for paper in range(PAPER_COUNT)
    }
    return {
        "papers": _papers(rng),
        "citations": _generate_citations(rng, edges),
        "reading_lists": [
            ("a", 3),
            ("a", 3),
            ("a", 9),
            ("A", 30),
            ("A", 999),
            ("far", 998),
            (None, 5),
            ("b", None),
        ],
        "paper_store": _generate_store_rows(rng, reference_lists),
        "paper_puts": _generate_puts(rng),
        "key_requests": _generate_requests(),
        "pair_lines": _generate_pair_lines(rng, edges),
        "dump_int_blocks": _blocks(rng, reference_lists, ""),
        "dump_string_blocks": _blocks(rng, reference_lists, "k"),
        "dump_json_lines": _generate_json_lines(rng, reference_lists),
    }


def _generate_edges(rng):
    edges = [
        (src, max(src - rng.randint(-1, 9), -2))
        for src in range(PAPER_COUNT - 4)
        for _ in range(rng.randint(0, 5))
    ]
    edges += [(src, CLASSIC) for src in range(5, PAPER_COUNT - 4, 2)]
    edges += [(BIBLIOGRAPHY, dst) for dst in range(36)] + [
        (SECOND_BIBLIOGRAPHY, dst) for dst in range(20, 45)
    ]
    edges += [(src, dst) for src in (80, 81, 82) for dst in range(10, src - 65)]
    edges += [(83, dst) for dst in range(2, 38)] + [
        (41, BIBLIOGRAPHY),
        (84, BIBLIOGRAPHY),
        (35, BIBLIOGRAPHY),
    ]
    edges += [
        (90, 91),
        (91, 92),
        (92, 90),
        (93, 94),
        (94, 93),
        (95, 95),
        (2**40, 2**40 + 1),
    ]
    return edges


def _papers(rng):
    author_names = ["Ada", " ada ", "ÉVA", "éva", "Bo", "Cy", "Di", "\tDi", "", None]
    venues = ["Graphs", " graphs ", "DATA", "Ünion", " ", "", None]
    return [
        (
            paper,
            rng.choice([f"On topic{paper % 3} and more", "", None]),
            rng.choice([None, [], *(rng.choices(author_names, k=3) for _ in range(6))]),
            rng.choice([None, -1, 0, 9999]) if paper % 11 == 10 else 1990 + paper // 3,
            rng.choice(venues),
            None,
        )
        for paper in range(PAPER_COUNT)
        if paper != 17
    ]


def _generate_citations(rng, edges):
    pairs = (
        edges
        + rng.choices(edges, k=60)
        + [edges[0]] * 30
        + [(None, 1), (1, None), (None, None), (96, None)]
    )
    rng.shuffle(pairs)

    def random_timestamp():
        return START_TIME + timedelta(
            days=rng.choice([0, 1, 2, 2, 2, 12]), minutes=15 * rng.randint(0, 16)
        )

    citations = [
        (n, src, dst, random_timestamp() if n % 23 else None)
        for n, (src, dst) in enumerate(pairs)
    ]
    return citations + rng.choices(citations, k=15)


def _generate_store_rows(rng, reference_lists):
    cells = {
        f"k{paper}": ",".join(f"k{ref}" for ref in refs)
        for paper, refs in reference_lists.items()
        if paper % 13
    }
    cells |= {
        "K5": "k5,,k4,",
        " k5": " ,k5",
        "ké": ",",
        "": "k6,k5",
        "a,b": "k6,k5,k5",
        "10": "9",
        "9": "10,9",
    }
    cells |= {"\U0001f600": "�", "�": "k4"}
    return [
        (key, cell, START_TIME + timedelta(hours=rng.randint(2, 5)))
        for key, cell in cells.items()
    ]


def _generate_puts(rng):
    items = [f"k{n}" for n in range(12)] + [None, "", "k1,k2", ","]
    keys = ["k7"] * 10 + [f"k{n}" for n in range(14)] + ["new", "", None]
    puts = [
        (
            n,
            rng.choice(keys),
            None if n % 17 == 0 else rng.choices(items, k=rng.randint(0, 6)),
            START_TIME + timedelta(hours=rng.randint(0, 6)),
        )
        for n in range(70)
    ]
    return puts + rng.choices(puts, k=8)


def _generate_requests():
    keys = (
        ["k3"] * 12
        + [None] * 12
        + ["", "k", "K5", " k5", "k50", "k9", "10", "zz", "￾", "\U0001f601"]
    )
    return [
        (n, *request)
        for n, request in enumerate(product(("get", "scan", "GET", None), keys))
    ]


def _generate_pair_lines(rng, edges):
    lines = [f"k{src},k{dst}" for src, dst in rng.choices(edges, k=60)] + [
        f"k{n},k{n + 20}" for n in range(9)
    ]
    return list(
        enumerate(
            [
                *lines,
                "",
                "k5",
                "k5,",
                ",k6",
                "a,b,k6",
                " k5, ",
                '"9",10',
                "9,10",
                "9,10",
            ]
        )
    )


def _blocks(rng, reference_lists, prefix):
    def format_block(paper, refs):
        lines = [
            f"#*Title {paper % 60}!",
            "#@Ada,Bo",
            f"#t{1990 + paper % 4}",
            "#cGraphs",
            f"#index{prefix}{paper}",
        ]
        return rng.choice(["\n", "\n", "\r\n"]).join(
            lines + [f"#%{prefix}{ref}" for ref in refs]
        )

    texts = [format_block(paper, refs) for paper, refs in reference_lists.items()]
    texts += [
        format_block(8, [1, 2]),
        format_block(8, [2, 1, 1]),
        format_block(9, []),
        *[format_block(12, reference_lists[12])] * 12,
    ]
    texts += [
        "",
        "junk without tags",
        "#*No id\n#%1",
        "#index\n#%1",
        "#index200\n#index\n#%1",
        "\n#index201\n#index202\n#%\n#%1\n #%2\ntext #%3\n#!See #%4 #%5\x85#%6",
        "#index007\n#%+5\n#%0006\n#t 1999\n#c\n#*",
        "#index-1\n#%-2147483648\n#t1999\n#t20000",
        "#index2147483648\n#%1\n#t٢٠٠٠",
        "#index 203\n#%1",
        "#index204\n#%7.0\n#T1999\n#xunknown",
        "#index205\n#%1,2\n#%é\n#*Ünï — Cödé ²\n#t2001",
        "#index٣\n#%1\r#%2",
    ]
    return [
        (3 * n, f"part-{3 * n // len(texts)}.txt", text) for n, text in enumerate(texts)
    ]


def uuid_of(number):
    """Return a deterministic, well-formed UUID for a paper number."""
    return f"abcdef00-0000-4000-8000-{number % 10**12:012d}"


def _generate_json_lines(rng, reference_lists):
    def to_json(**fields):
        return json.dumps(fields)

    def to_random_case_uuids(refs):
        return [
            rng.choice([str.lower, str.lower, str.upper])(uuid_of(ref)) for ref in refs
        ]

    valid_id = uuid_of(5)
    texts = [
        to_json(
            id=uuid_of(paper),
            title=f'A "tïtle" {paper}',
            authors=["Ada"],
            year=2000,
            references=to_random_case_uuids(refs),
        )
        for paper, refs in reference_lists.items()
    ]
    texts += [
        to_json(references=[valid_id], id=uuid_of(8)),
        *[to_json(id=uuid_of(9))] * 12,
    ]
    texts += [
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{to_json(id=valid_id)}]",
        "{}",
        to_json(id=valid_id)[:-2],
        "{'id': 'a'}",
    ]
    texts += [
        to_json(id=valid_id) + " junk",
        to_json(id=valid_id) * 2,
        to_json(id=valid_id) + ",{}",
        to_json(id=valid_id) + "]}",
    ]
    texts += [
        to_json(id=value)
        for value in (
            None,
            "",
            7,
            -3,
            7.0,
            True,
            [valid_id],
            {"id": valid_id},
            f" {valid_id}",
            valid_id + "\n",
        )
    ]
    edge_case_references = [
        None,
        valid_id,
        5,
        {},
        [None, "", valid_id],
        [1, valid_id],
        [1.5],
        [True],
        [[valid_id]],
    ]
    edge_case_references += [["a,b", ","], ["1-1-1-1-1"]]
    texts += [
        to_json(id=uuid_of(100 + n), references=refs)
        for n, refs in enumerate(edge_case_references)
    ]
    texts += [
        to_json(
            id="typed", title=5, authors="Ada", year="2001", venue=["x"], abstract=None
        ),
        to_json(
            id="typed",
            title="",
            authors=["Ada", None],
            year=2001.5,
            extra={"id": "inner", "year": 1},
        ),
        to_json(
            id="typed", authors=["Ada", 1], year=2**31, venue=" V ", abstract="a\nb"
        ),
        to_json(id="typed", authors=[], year=-1),
    ]
    return [
        (2 * n, f"part-{3 * n // len(texts)}.json", text)
        for n, text in enumerate(texts)
    ]
