"""Generate a small synthetic export full of edge cases.

It has nulls throughout, duplicate rows, negative row numbers, special characters, a skewed study
with a third of the events, and three overlapping studies with more than a hundred drugs each.
"""

import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

HOT_STUDY = "NCT1"
SKEWED_STUDIES = [HOT_STUDY, "NCT2", "EUCTR3"]
STUDY_IDS = [
    *(
        f"{prefix}{number}"
        for prefix in ("NCT", "EUCTR", "ChiCTR", "nct")
        for number in range(1, 16)
    ),
    *(
        None,
        None,
        "",
        " NCT1",
        "ISRCTN1",
        "IRCT1",
        "KCT1",
        "CTRI/1",
        "DRKS1",
        "JPRN-1",
        "ACTRN1",
        "試1",
    ),
]
DRUG_NAMES = [
    *(
        "alphamab",
        " ALPHAMAB\u00a0",
        "Alphamab\t",
        "alphamba",
        "lphamab",
        "betanib",
        "betanib xr",
    ),
    *(
        "5-fluoro ALFA-2b",
        "anti-β注射液",
        "éprexor®",
        "ab",
        "a",
        "😀ide",
        "￥ide",
        "#1",
        "NULL",
    ),
    *(
        'say "x", y\\z',
        "two\r\nlines",
        "carriage\rreturn",
        '""',
        "x" * 3000,
        "x" * 2999 + "y",
    ),
    *(None, "", " ", "placebo", "N/A", "nan", "Not specified", "placebo tablet"),
]
RARE_DRUGS = [f"zx-{number}" for number in range(170)]
EVENT_NAMES = [
    *(
        "nausea",
        "NAUSEA ",
        "\u3000rash",
        "headache",
        "back pain",
        "adrenal insufficiency",
        "fall",
    ),
    *(
        "rash; nausea",
        "cough ;; rash",
        'odd "name"\\',
        "tab\there",
        "發熱",
        "γ-gt raised",
        "a.b%",
    ),
    *(None, "", "nan", " NaN ", "None", "long " * 400 + "rash"),
]
RARE_EVENTS = [
    f"{name} (day {day})" for name in ("rash", "cough", "fall") for day in range(14)
]
KEYWORDS = [
    ("Gastrointestinal", "nause"),
    ("Skin/Subcutaneous", "rash"),
    ("Renal/Urinary", "renal"),
    ("Musculoskeletal", "back pain"),
    ("General/Constitutional", "pain"),
    ("Endocrine", "adrenal"),
    ("Gastrointestinal", "a.b%"),
    ("Respiratory", "cough "),
    ("It's odd", '"name"\\'),
    ("Never", "Fall"),
]
INVALID_NUMBERS = [
    None,
    "",
    "n/a",
    "3d",
    "NaN",
    "1,200",
    "1e999",
    "0x10",
    "\u00a05",
    "5\u2028",
    "٣",
]
COUNTS = [
    "0",
    "1",
    "1",
    "2",
    "3",
    "+4",
    "5.",
    " 8\n",
    "12e0",
    ".5",
    "40",
    "800",
    "-1",
    "-0",
]
GRADES = [
    "1",
    "2",
    "2",
    "3",
    "3.0",
    "4",
    "5",
    "2.5",
    "10",
    "0",
    "-0.5",
    "-2",
    "Grade 3",
]
FLAGS = [
    None,
    "",
    "true",
    "TRUE",
    "Approved",
    "y",
    "Y",
    " yes",
    "1",
    "1.0",
    "0",
    "Serious",
    "no",
]
PHASES = [
    None,
    "",
    "PHASE1",
    "Phase 1",
    "PHASE2",
    "Phase 2/Phase 3",
    "EARLY_PHASE1",
    "NA",
    "IV",
]
STATUSES = [
    None,
    "",
    "COMPLETED",
    "Completed",
    "TERMINATED",
    "UNKNOWN_STATUS",
    "NOT_YET_RECRUITING",
    "RECRUITING",
]
AGES = [None, "", "18 Years", " 65 Years\u00a0", "N/A", "nan", "None", "none"]
SEXES = [None, "", "ALL", "All", "FEMALE", "female", "MALE", "Both"]
DOSES = [
    *(
        "200mg IV every 3 weeks",
        "2.5 mg/kg sc once weekly",
        "1,000 mg oral",
        ".5 mg b.i.d.",
        "0 mg",
    ),
    *(
        "0.25 mg",
        "0.35 mg",
        "50 mg",
        "100\u00a0mg",
        "5 µg",
        "5 μg",
        "10 gélules",
        "75 mg/m²",
        "1.2.3 g",
    ),
    *(
        "0.0005 mg tid",
        "20000000 iu",
        "7. units one-time",
        "tablets",
        "bi-weekly iv_line",
        "it",
    ),
]
IDENTIFIERS = [None] * 30 + [
    "",
    " ",
    " DB1",
    "db1",
    *(f"DB{number}" for number in range(150)),
]
TEXTS = [
    None,
    None,
    "",
    " padded ",
    "NA",
    "a; b",
    'q"uo,te\\',
    "x\r\ny\rz\n",
    "😀" * 150,
]
LINK_TYPES = ["same_trial", "extension_of", "extension_of", "sibling", "Sibling"]
DOCUMENT_TYPES = [None, "pubmed", "Reference", "grant", "preference"]

_MONTH_BOUNDARY = datetime(2025, 7, 1, tzinfo=UTC)
TIMES = [
    None,
    *(
        _MONTH_BOUNDARY + timedelta(microseconds=offset)
        for offset in (-1, 0, 1, 500_000)
    ),
    *(
        _MONTH_BOUNDARY - timedelta(days=days, minutes=minutes)
        for days in (1, 40, 900)
        for minutes in (5, 25, 70)
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for the raw tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(count: int, **columns: Sequence | Callable) -> list[dict]:
        def sample_value(source: Sequence | Callable) -> object:
            return source() if callable(source) else rng.choice(source)

        return [
            {name: sample_value(source) for name, source in columns.items()}
            for _ in range(count)
        ]

    def build_table(*batches: list[dict], exact_duplicates: bool = False) -> list[dict]:
        rows = [row for batch in batches for row in batch]
        rows += rng.sample(rows, len(rows) // 10)
        row_numbers = rng.sample(range(-(2**40), 2**40), len(rows))
        numbered_rows = [
            row | {"row_no": row_no} for row, row_no in zip(rows, row_numbers)
        ]
        return numbered_rows + numbered_rows[:5] if exact_duplicates else numbered_rows

    def generate_intervention_name() -> str | None:
        name = rng.choice(DRUG_NAMES[:7] * 20 + DRUG_NAMES + RARE_DRUGS[:60])
        return name and f"{name} {rng.choice(DOSES)}"

    skewed_ids = STUDY_IDS + [HOT_STUDY] * (len(STUDY_IDS) // 2)
    drug_fields = {
        "rx_normalized_name": IDENTIFIERS + [None] * 400,
        "drugbank_id": IDENTIFIERS + [None] * 300,
        "drug_moa_id": [None] * 8 + ["", "MOA-1"],
        "drug_description": TEXTS,
        **dict.fromkeys(("fda_approved", "ema_approved", "pmda_approved"), FLAGS),
    }
    float_values = [None, 0.0, 10.0, 7.5, -3.0, float("nan"), float("inf")]
    return {
        "studies": build_table(
            generate_rows(
                160,
                study_id=skewed_ids,
                phase=PHASES,
                status=STATUSES,
                start_year=[None, 1900, 2020, 2021],
                enrollment=COUNTS * 2 + INVALID_NUMBERS + ["2000000"] * 3,
                title=TEXTS,
                sponsor_type=[None, "INDUSTRY", "ACADEMIC"],
                minimum_age=AGES,
                maximum_age=AGES,
                gender=SEXES,
                posted_at=TIMES,
            )
        ),
        "drugs": build_table(
            generate_rows(
                420,
                study_id=STUDY_IDS,
                drug_name=DRUG_NAMES * 8 + RARE_DRUGS,
                **drug_fields,
            ),
            generate_rows(
                520,
                study_id=SKEWED_STUDIES,
                drug_name=DRUG_NAMES + RARE_DRUGS,
                **drug_fields,
            ),
        ),
        "conditions": build_table(
            generate_rows(
                160,
                study_id=skewed_ids,
                condition_name=TEXTS * 6 + RARE_EVENTS,
                condition_mesh_id=IDENTIFIERS[:50],
            )
        ),
        "disposition": build_table(
            generate_rows(
                420,
                study_id=skewed_ids,
                intervention_type=[
                    "Drug",
                    "DRUG",
                    "Non-drug therapy",
                    "drug/device",
                    "Device",
                    None,
                ],
                intervention_name=generate_intervention_name,
            )
        ),
        "relations": build_table(
            generate_rows(
                70, study_id=STUDY_IDS, relation_type=LINK_TYPES, related_id=STUDY_IDS
            ),
            generate_rows(
                120,
                study_id=skewed_ids,
                relation_type=DOCUMENT_TYPES,
                related_id=TEXTS + ["11", "10.1/x"],
            ),
        ),
        "adverse_events": build_table(
            generate_rows(
                700,
                study_id=skewed_ids[8:] + SKEWED_STUDIES * 6,
                adverse_event_name=EVENT_NAMES * 4 + RARE_EVENTS,
                meddra_id=[None, "1", "2"],
                severity=GRADES * 2 + INVALID_NUMBERS,
                num_affected=COUNTS * 4 + INVALID_NUMBERS,
                num_at_risk=COUNTS * 4 + INVALID_NUMBERS,
                serious=FLAGS,
                reported_at=TIMES,
            ),
            generate_rows(2, study_id=["NCT5"]),
        ),
        "outcomes": build_table(
            generate_rows(
                120,
                study_id=skewed_ids,
                outcome_type=["stopped", "stopped", "Stopped", "positive", None],
                why_stopped=[
                    None,
                    "",
                    " ",
                    "safety",
                    " SAFETY\u00a0",
                    "funding",
                    "Other",
                ],
            )
        ),
        "drug_moa": build_table(
            generate_rows(
                150,
                drug_moa_id=[None, "MOA-2", "MOA-3"],
                drugbank_id=IDENTIFIERS,
                drug_name=[
                    "alphamab",
                    "betanic",
                    "b",
                    "ide",
                    "zx-100",
                    "x" * 3001,
                    "",
                    "placebo",
                    None,
                ],
                target_name=[None, "", "kinase", "Kinase", "é channel"],
            )
        ),
        "organ_keywords": [
            {"rule_no": 10 * index - 20, "organ_system": organ, "keyword": keyword}
            for index, (organ, keyword) in enumerate(KEYWORDS)
        ][::-1],
        "alt_studies": build_table(
            generate_rows(
                60,
                study_id=STUDY_IDS + ["NEW1", "NEW2"] * 4,
                study_phase=PHASES,
                recruitment_status=["Open"],
                overall_status=STATUSES,
                min_age=AGES,
                sex=SEXES,
                target_size=[99],
                enrollment_count=float_values,
                posted_at=TIMES,
            ),
            exact_duplicates=True,
        ),
        "alt_drugs": build_table(
            generate_rows(
                80,
                study_id=STUDY_IDS,
                drug=["Brand"],
                name=lambda: rng.choice(DRUG_NAMES) or None,
                rxnorm_name=IDENTIFIERS,
                db_id=IDENTIFIERS,
                moa=TEXTS,
                fda_approved=[None, True, False],
                ema_approved=[None, 0, 1, -1],
                pmda_approval=[None, "", " ", "false", "granted"],
            ),
            exact_duplicates=True,
        ),
        "alt_adverse_events": build_table(
            generate_rows(
                150,
                study_id=skewed_ids,
                term=["TERM"],
                event_name=EVENT_NAMES + RARE_EVENTS,
                subjects_affected=[1],
                num_events=[None, 0, 3, 50, -1],
                subjects_at_risk=float_values,
                is_serious=[None, True, False],
            ),
            exact_duplicates=True,
        ),
    }
