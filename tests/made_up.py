"""Small synthetic test tables, including malformed values."""

from __future__ import annotations

import random
from datetime import date, timedelta

from caseledger.schema import AGE_BANDS, AGE_LABELS

AGE_RANGES = dict(
    zip(AGE_BANDS, [(0, 4), (5, 14), (15, 34), (35, 59), (60, 79), (80, 125)])
)
GROUPS = [(sex + band, sex, *ages) for sex in "mw" for band, ages in AGE_RANGES.items()]

INVALID_INTEGERS = [
    None,
    "",
    " ",
    "-",
    "+",
    "3.0",
    "1e2",
    "k.A.",
    "1 2",
    "\t4",
    "5\n",
    "٣",
    "9" * 20,
]
INVALID_DATES = [
    None,
    "",
    "2020-04-01",
    "1.4.2020",
    "2020/02/30",
    "2020/4/1 00:00",
    "20/4/1",
    "2020/4",
]


def make_feed_line(
    line_no,
    fid,
    district="1001",
    sex="M",
    age="A15-A34",
    day="2020/03/01",
    counts=(1, 0, 0),
    note=None,
):
    cases, deaths, recoveries = (
        count if count is None else str(count) for count in counts
    )
    return (
        line_no,
        fid,
        "Land",
        "Ort",
        age,
        sex,
        cases,
        deaths,
        day,
        district,
        recoveries,
        note,
    )


def make_postcode_line(line_no, postcode, district, state="SH", name="District"):
    return (
        line_no,
        str(postcode),
        "Place",
        f"State {state}",
        state,
        name,
        str(district),
    )


def make_fact_tables(reports) -> dict[str, list[tuple]]:
    """Build the four fact tables from ``(krs, bev, datum, cases[, deaths[, recoveries]])`` rows."""
    tables = {"meldung": [], "fall": [], "todesfall": [], "genesen": []}
    for ref, (krs, bev, day, *counts) in enumerate(reports, start=1):
        tables["meldung"].append((ref, krs, bev, day))
        for name, count in zip(("fall", "todesfall", "genesen"), counts):
            if count:
                tables[name].append((ref, count))
    return tables


def make_small_deliveries() -> dict[str, list[tuple]]:
    """Build raw inputs with three districts and ten feed lines, small enough to verify by hand."""
    lines = [
        ("1", "01001", "M", "A15-A34", "2020/03/01 00:00:00", (2, 0, 1)),
        ("2", "01001", "W", "A35-A59", "2020/03/01 00:00:00", (3, 1, 0)),
        ("3", "11004", "W", "A80+", "2020/03/03 00:00:00", (4, 2, 0)),
        ("4", "11012", "M", "A15-A34", "2020/03/03 00:00:00", (1, 0, 1)),
        ("5", "01001", "M", "A15-A34", "2020/03/08 00:00:00", (5, 0, 0)),
        ("6", "01001", "M", "A15-A34", "2020/03/09 00:00:00", (-1, 0, 0)),
        ("7", "01001", "M", "unbekannt", "2020/03/10 00:00:00", (7, 0, 0)),
        ("8", "01001", "unbekannt", "A15-A34", "2020/03/02 00:00:00", (8, 0, 0)),
        ("9", "09999", "W", "A05-A14", "2020/03/02 00:00:00", (9, 0, 0)),
        ("1", "01002", "W", "A60-A79", "2020/03/04 00:00:00", (6, 0, 0)),
    ]
    return {
        "bev_gruppe": GROUPS,
        "postcode_file": [
            make_postcode_line(1, "24937", "01001"),
            make_postcode_line(2, "24103", "01002"),
            make_postcode_line(3, "10115", "11000", state="BE"),
        ],
        "population_wide": [
            (1, "1001", *["10"] * 6, *["20"] * 6),
            (2, "1002", *["30"] * 6, *["40"] * 6),
            (3, "11000", *["100"] * 6, *["200"] * 6),
        ],
        "case_feed": [
            make_feed_line(line_no, *line)
            for line_no, line in enumerate(lines, start=1)
        ],
        "hospital_lines": [
            (1, "beds.csv", "2019;01001;North;2;300;9"),
            (2, "beds.csv", "2019;01002;South;-;-;-"),
        ],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small versions of all input tables with nulls, orphans, negative counts and hot keys."""
    rng = random.Random(seed)
    districts = [11000, -5, 2**40, *range(1001, 1061)]
    tables = {
        **_make_edge_case_dimensions(rng, districts),
        **_make_edge_case_facts(rng, districts),
    }
    raw_inputs = {
        "case_feed": _make_edge_case_feed(rng, districts, tables["meldung"]),
        "postcode_file": _make_edge_case_postcodes(rng, districts),
        "population_wide": _make_edge_case_population(rng, districts),
        "hospital_lines": _make_edge_case_hospitals(rng, districts),
    }
    for name, lines in raw_inputs.items():
        tables[name] = [(3 * i - 10, *line) for i, line in enumerate(lines)]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _sample_with_outliers(rng: random.Random, default, *outliers, odds: float = 0.06):
    return rng.choice(outliers) if rng.random() < odds else default


def _spelled(rng: random.Random, number: int, odds: float = 0.03) -> str | None:
    text = _sample_with_outliers(
        rng, str(number), f" {number} ", f"{number:+d}", f"{number:022d}", odds=0.1
    )
    return _sample_with_outliers(rng, text, *INVALID_INTEGERS, odds=odds)


def _make_edge_case_dimensions(
    rng: random.Random, districts: list[int]
) -> dict[str, list[tuple]]:
    groups = [
        *GROUPS,
        ("d60_79", "d", 60, 79),
        ("d00_04", "d", 0, 4),
        ("x", None, None, 50),
    ]
    population = []
    for krs in [*districts[:-2], 7777]:
        codes = [group[0] for group in groups[:13] if rng.random() < 0.7] + ["zz"] * (
            krs % 4 == 0
        )
        count_override = {1001: [None], 1002: [0], 1003: [-4]}.get(krs)
        counts = count_override or [None, 0, *range(50, 900, 60)]
        population += [(krs, code, rng.choice(counts)) for code in codes]
    population += [(11000, "x", 2**31 - 1), (districts[-2], "m80_pl", 40)]
    names = ["Twin", "Twin", None, "", 'Ober, "Alt"\nau ', "Süd\\"]
    return {
        "land": [
            ("AA", 'Alpha, "Upper"'),
            ("BB", None),
            ("aa", " Lower "),
            ("ZZ", "Unused"),
        ],
        "bev_gruppe": groups,
        "kreis": [
            (
                krs,
                rng.choice(["AA", "AA", "AA", "BB", "BB", "aa", "??", None]),
                rng.choice(names),
            )
            for krs in districts
        ],
        "bevoelkerung": population,
    }


def _make_edge_case_report(rng: random.Random, districts: list[int]) -> tuple:
    krs = 1010 if rng.random() < 0.33 else rng.choice(districts[:-6] + districts[-3:])
    day = date(2020, 3, 25) + timedelta(
        int(rng.triangular(0, 220, rng.choice([15, 200])))
    )
    return krs, rng.choice(GROUPS)[0], day


def _make_edge_case_facts(
    rng: random.Random, districts: list[int]
) -> dict[str, list[tuple]]:
    reports = [(0, 1004, "m00_04", date(2020, 3, 21))]
    for ref in range(2**31 - 700, 2**31 + 800):
        krs, bev, day = _make_edge_case_report(rng, districts)
        bev = _sample_with_outliers(rng, bev, None, "zz", "M15_34", "x", "d60_79")
        reports.append(
            (
                ref,
                _sample_with_outliers(rng, krs, None, 7777),
                bev,
                _sample_with_outliers(rng, day, None),
            )
        )

    def make_count_rows(fraction: float, typical_counts: list[int]) -> list[tuple]:
        refs = [
            ref for ref in range(2**31 - 700, 2**31 + 830) if rng.random() < fraction
        ]
        return [
            (
                ref,
                _sample_with_outliers(
                    rng, rng.choice(typical_counts), None, 0, -3, 60, odds=0.1
                ),
            )
            for ref in refs
        ]

    return {
        "meldung": reports,
        "fall": make_count_rows(0.9, [1, 1, 2, 3, 5, 12]),
        "todesfall": make_count_rows(0.2, [1, 1, 2]),
        "genesen": make_count_rows(0.6, [1, 2, 3]),
    }


def _make_edge_case_feed(
    rng: random.Random, districts: list[int], stored_reports: list[tuple]
) -> list[tuple]:
    existing = [
        report
        for report in stored_reports
        if None not in report and report[2][1:] in AGE_RANGES
    ]
    new = [
        (2**31 + 800 + i, *_make_edge_case_report(rng, districts)) for i in range(300)
    ]
    placeholders = [(1, *_make_edge_case_report(rng, districts)) for _ in range(300)]
    key_conflicts = [
        (report[0], *_make_edge_case_report(rng, districts))
        for report in rng.sample(existing, 200)
    ]
    lines = []
    for ref, krs, bev, day in existing[50:] + new + placeholders + key_conflicts:
        date_strings = [
            f"{day:%Y/%m/%d} 23:30:00+02",
            f"{day.year}/{day.month}/{day.day}",
        ]
        age = AGE_LABELS[AGE_BANDS.index(bev[1:])]
        line = make_feed_line(
            None,
            _spelled(rng, ref),
            _spelled(rng, rng.choice([11000, 11999, 12000]) if krs == 11000 else krs),
            _sample_with_outliers(
                rng, bev[0].upper(), bev[0], None, "", " M", "unbekannt", "D", odds=0.15
            ),
            _sample_with_outliers(
                rng,
                age,
                None,
                "",
                "5-14",
                "15 bis 34",
                "A60+",
                "A35-A59 (2)",
                odds=0.15,
            ),
            _sample_with_outliers(
                rng, rng.choice(date_strings), *INVALID_DATES, odds=0.03
            ),
            [
                _spelled(rng, rng.choice([-1, 0, 0, 1, 1, 2, 3]), odds=0.01)
                for _ in range(3)
            ],
            _sample_with_outliers(rng, None, "", ' a, "b"\r\nc\\', "it's 📋", '"'),
        )
        lines.append(line[1:])
    lines += rng.sample(lines, 100) + [lines[0]] * 200
    rng.shuffle(lines)
    return lines


def _make_edge_case_postcodes(rng: random.Random, districts: list[int]) -> list[tuple]:
    listed_districts = districts[:1] + districts[2:8] + districts[11:] + [5001, 5002]
    links = [(krs, 100 + i) for i, krs in enumerate(listed_districts)]
    links += [(krs, 1) for krs in listed_districts[:38]] + [
        (krs, 2) for krs in listed_districts[4:42]
    ]
    links += [(krs, 101 + i) for i, krs in enumerate(listed_districts) if i % 9 != 7]
    links += rng.sample(links, 60)
    lines = []
    for krs, postcode in links:
        state = _sample_with_outliers(
            rng, "AA" if krs % 2 else "CC", None, "aa", "", "AAA", "AA ", odds=0.2
        )
        state_name = _sample_with_outliers(
            rng, f"State {state}", None, "s" * 256, odds=0.3
        )
        name = _sample_with_outliers(
            rng, f"Kreis {krs}", None, "Mühl", "Mühl", "📋" * 255, "k" * 256, odds=0.3
        )
        codes = _spelled(rng, postcode, odds=0.02), _spelled(rng, krs, odds=0.02)
        lines.append((codes[0], "Place", state_name, state, name, codes[1]))
    lines.append(("900", "Place", "n" * 256, "NN", "Stateless", "5003"))
    rng.shuffle(lines)
    return lines


def _make_edge_case_population(rng: random.Random, districts: list[int]) -> list[tuple]:
    counts = [-1, 0, 50, 110]
    return [
        (
            _spelled(rng, krs),
            *[_spelled(rng, rng.choice(counts), 0.2) for _ in range(12)],
        )
        for krs in [*districts[5:], *districts[5:25], 5001, 5003, 7777]
    ]


def _make_edge_case_hospitals(rng: random.Random, districts: list[int]) -> list[tuple]:
    def make_valid_lines() -> list[str]:
        names = ["Plain", "", '"Semi; colon"', '"Two ""quoted; words"""', 'Inch " mark']
        count_fields = ["-;-;-"] * 12 + [
            "-;x",
            "1;120;4",
            " 2 ;+30",
            '"3";"040";',
            "0;0;0",
            "1;-5;0",
        ]
        return [
            f"2019;{krs};{rng.choice(names)};{rng.choice(count_fields)}"
            for krs in districts
        ]

    bad_lines_by_file = {
        "a_sound.csv": ["2019;unknown;Skipped;-;"],
        "b_short.csv": [None, "", "2019;1001;Cut;-", '2019;1001;"Open;1;2;3'],
        "c_numbers.csv": ["2019;1001;Name;1;-", "2019;1001;Name;1;", ";;;;"],
        "d_unknown.csv": ["2019;11001;Borough;1;5"],
        "e_repeats.csv": [
            "2019;1020;Name;1;50",
            "2019;01020;Name;1;60",
            "2019;8888;Name;1;9",
        ],
    }
    return [
        (name, line)
        for name, bad_lines in bad_lines_by_file.items()
        for line in make_valid_lines() + bad_lines
    ]
