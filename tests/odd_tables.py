"""A small, deterministic synthetic dataset covering dirty data and edge cases.

Source order values are sparse, both positive and negative, and independent of physical row order.
The data is skewed, with one company holding a third of the notices, and lines from different
files are interleaved.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from itertools import accumulate

from tests.builders import (
    Row,
    make_wkb_multipolygon,
    quote,
    make_wkb_square,
    make_valid_cnpj,
    wrap,
)
from vinculo import schemas

IDS = [
    make_valid_cnpj(root, n)
    for root in (0, 7, 1234567, 11222335, 99887766)
    for n in (1, 2)
]
IDS += [make_valid_cnpj(root) for root in range(20000001, 20000021)]
BAD_IDS = [None, "", " ", "n/a", "NA", "0" * 14, "0" * 15, "1" * 14, "9" * 40]
BAD_IDS += ["١٢٣", "1.1222333E13", "12345678909", "000.111.222-33"]
CODES = [None, "", " ", "111301", "0111301", "0111302", "4711301"]
CODES += ["47.11-3/01", "9999999", "810099"]
CODE_LISTS = [
    None,
    "",
    ",",
    "111301",
    "0111301, 111301,4711301,",
    " 810099 ,x y,,9999999",
]
TEXTS = [
    None,
    "",
    " ",
    "NA",
    ' a,"b" ',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "ação",
    "𝒜",
]
NAMES = [
    *TEXTS,
    "SERRARIA ALFA BETA LTDA",
    "serraria  beta alfa",
    "ALFA BETA",
    "POSTO GAMA",
]
NAMES += [
    "GAMA",
    *(
        " ".join(f"W{i}" for i in range(*bounds))
        for bounds in ((0, 8), (0, 12), (2, 14))
    ),
]
STATES = [None, "", "NA", "pa", "PA ", "PA", "PA", "PA", "CE", "MT"]
DAYS = [
    None,
    date(1900, 1, 1),
    date(1980, 12, 31),
    date(1981, 1, 1),
    date(1985, 12, 31),
]
DAYS += [date(1986, 1, 1), date(1986, 1, 2), date(1991, 5, 5), date(2000, 2, 29)]
DAYS += [date(2025, 12, 31), date(2026, 1, 1)]
TIMES = [
    None,
    datetime(1999, 12, 31, 23, 59),
    datetime(2018, 11, 4, 0, 30),
    datetime(2020, 3, 1),
]
AMOUNTS = [
    None,
    0.0,
    -12.345,
    0.01,
    100.0,
    250.5,
    3e3,
    1e9,
    math.nan,
    math.inf,
    -math.inf,
]
RATES = [("Cruzeiro", 1991, 7.0), ("Real", 2000, 1.0), ("Cruzado", 1986, 3.0)]
RATES += [("Cruzeiro", 1981, 9.0)]
PRICE_INDEX_ROWS = [
    (198012, None, 1.5),
    (198512, 4.0, None),
    (198601, 0.0, 0.0),
    (200002, 50.0, 3.0),
]
PRICE_INDEX_ROWS += [(202512, None, None)]
COMPACT_DATES = [
    "19860101",
    "20000229",
    "20010229",
    "18991231",
    "2000-1-1",
    "19990101\n",
]
COMPACT_DATES += [None, "", "0"]
MUNICIPALITY_CODES = [
    None,
    "",
    " ",
    "01500001",
    "1500001.0",
    "150000",
    "150001",
    "9999999",
]
MUNICIPALITY_CODES += ["1500001", "1500002", "1500009"] * 3
CLAUSES = [
    "",
    " \n",
    "Art. 7, § 0º, da Norma 1-k",
    " \tART.  007,\r\n§ 00º, DA norma 1-K\v",
]
CLAUSES += [
    f"Art. 7, § 2º, da Norma 01{suffix}"
    for suffix in ("", ",", ', "a"\nb', " ,", ".", "\u212a")
]
CLAUSES += [
    f"Art. {number}, § 1º, da Norma A" for number in ("9" * 9, "0" * 10, "٧", "")
]


def make_edge_case_tables() -> dict[str, list[Row]]:
    rng = random.Random(7)
    infractions = [_random_notice(rng) for _ in range(900)]
    for index, row in enumerate(infractions[::2]):
        row["enquadramento_legal"] = ";".join(
            random.Random(index).choices(CLAUSES, k=index % 5)
        )
    revisions = [
        {**_random_notice(rng), **{name: existing[name] for name in schemas.NOTICE_KEY}}
        for existing in rng.choices(infractions[:40], k=80)
    ]
    inserts = [{**_random_notice(rng), "num_ai": "NEW"} for _ in range(120)]
    updates = _assign_sparse_order(rng, revisions + inserts, "update_id")
    tables = {
        "infractions": infractions,
        "registry": [_random_company(rng) for _ in range(90)],
        "establishments": [_random_establishment(rng) for _ in range(90)],
        "cnae_dictionary": [
            _random_subclass(rng, code) for code in [*CODES[:7], "810099", "111301"]
        ],
        "registry_lines": _interleave(rng, _make_registry_files(rng)),
        "establishment_dump": _interleave(rng, _make_dump_files(rng)),
        "cnae_lines": _interleave(rng, _make_hierarchy_files(rng)),
    }
    return {
        **{
            name: _assign_sparse_order(rng, rows, "src_order")
            for name, rows in tables.items()
        },
        "infraction_updates": updates + updates[:30],
        "municipalities": [
            {
                "code_muni": 1500000 + i,
                "name_muni": rng.choice(["São João", "Óbidos", None, f"Vila {i}"]),
                "abbrev_state": rng.choice(["PA", "CE", None]),
                "geom": (
                    make_wkb_multipolygon(make_wkb_square(i, 0)) if i != 9 else None
                ),
            }
            for i in range(1, 11)
        ],
        "states": [
            {"abbrev_state": s, "geom": make_wkb_square(0, 0)}
            for s in ("AC", "CE", "MT", "PA")
        ],
        "currency_rates": [
            {"moeda": name, "valid_from": date(year, 1, 1), "units_per_real": rate}
            for name, year, rate in RATES
        ],
        "price_index": [
            dict(zip(schemas.TABLES["price_index"].names, row))
            for row in PRICE_INDEX_ROWS
        ],
    }


def _assign_sparse_order(rng: random.Random, rows: list[Row], column: str) -> list[Row]:
    """Assign order values that span the int64 range with varying gaps, then shuffle the rows."""
    gaps = rng.choices([1, 1, 1, 2, 9_000, 2**30, 2**63 // len(rows)], k=len(rows) - 3)
    orders = [-(2**63), *accumulate(gaps, initial=-sum(gaps) // 2), 2**63 - 1]
    numbered_rows = [
        {**row, column: order} for row, order in zip(rows, orders, strict=True)
    ]
    rng.shuffle(numbered_rows)
    return numbered_rows


def _interleave(rng: random.Random, files: dict[str, list[str]]) -> list[Row]:
    file_sequence = [name for name, lines in files.items() for _ in lines]
    rng.shuffle(file_sequence)
    line_iterators = {name: iter(lines) for name, lines in files.items()}
    return [
        {"file_name": name, "line_text": next(line_iterators[name])}
        for name in file_sequence
    ]


def _random_cnpj_format(rng: random.Random, cnpj: str) -> str | None:
    formatted = f"{cnpj[:2]}.{cnpj[2:5]}.{cnpj[5:8]}/{cnpj[8:12]}-{cnpj[12:]}"
    typo_index = rng.randrange(14)
    mistyped = f"{cnpj[:typo_index]}{rng.randrange(10)}{cnpj[typo_index + 1 :]}"
    variants = [
        cnpj,
        formatted,
        cnpj.lstrip("0"),
        mistyped,
        f"{cnpj}0",
        rng.choice(BAD_IDS),
    ]
    return rng.choices(variants, [5, 5, 3, 1, 0.5, 2])[0]


def _random_notice(rng: random.Random) -> Row:
    return {
        **{name: rng.choice(TEXTS) for name in schemas.NOTICE_COLUMNS},
        "cpf_cnpj": _random_cnpj_format(
            rng, IDS[6] if rng.random() < 0.4 else rng.choice(IDS)
        ),
        "enquadramento_juridico": rng.choice(
            [*["CNPJ"] * 12, "CPF", "cnpj", "CNPJ ", None]
        ),
        "data_auto": rng.choice(DAYS),
        "ultima_atualizacao_relatorio": rng.choice(TIMES),
        "num_ai": rng.choice([None, "", "S/N", "s/n", f"{rng.randrange(300)}-D"]),
        "nome_razao_social": rng.choice(NAMES),
        "nome_municipio": rng.choice(
            [*TEXTS, "SAO JOAO", "óbidos", "VILA 2", "Vila  3"]
        ),
        "codigo_municipio": rng.choice(MUNICIPALITY_CODES),
        "uf": rng.choice(STATES),
        "tipo_infracao": rng.choice([None, "", "Lavra", "Área", "Poluição"]),
        "moeda": rng.choice(
            [None, "", "Real", "Real", "REAL", "Cruzeiro", "Unidade fiscal"]
        ),
        "valor_auto": rng.choice(AMOUNTS),
    }


def _random_company(rng: random.Random) -> Row:
    return {
        "cnpj_receita": _random_cnpj_format(rng, rng.choice(IDS[::2])),
        "cnae_fiscal_principal": rng.choice(CODES),
        "cnae_fiscal_secundaria": rng.choice(CODE_LISTS),
        "data_referencia": rng.choice(DAYS),
    }


def _random_establishment(rng: random.Random) -> Row:
    cnpj = rng.choice(IDS)
    parts = zip(
        schemas.ESTABLISHMENT_ID_PARTS, (cnpj[:8], cnpj[8:12], cnpj[12:]), strict=True
    )
    return {
        **{
            name: rng.choices(
                [part, str(int(part)), f"{part}9", "", None], [20, 10, 1, 1, 1]
            )[0]
            for name, part in parts
        },
        "matriz_filial": rng.choice(["1", "1", "2", None]),
        "situacao_cadastral": rng.choice(["02", "2", "08", "8", "008", "", None]),
        "data_situacao_cadastral": rng.choice(COMPACT_DATES),
        "data_inicio_atividade": rng.choice(COMPACT_DATES),
        "cnae_fiscal_principal": rng.choice(CODES),
        "cnae_fiscal_secundaria": rng.choice(CODE_LISTS),
        "cep": rng.choice([*TEXTS, "a;b", "x,NA,NA\n\ny"]),
        "uf": rng.choice(STATES),
        "municipio": rng.choice(TEXTS),
        "nome_fantasia": rng.choice(NAMES),
        "ddd_1": rng.choice([None, None, "", "1", "12"]),
        "telefone_1": rng.choice([None, None, "", "23", "3", str(rng.randrange(99))]),
        "correio_eletronico": rng.choice(
            [*[None] * 25, "", " ", "a@x.example", " A@X.example"]
        ),
    }


def _random_subclass(rng: random.Random, code: str | None) -> Row:
    values = [None, "", "01", "1", "Ação"]
    descriptors = {name: rng.choice(values) for name in schemas.HIERARCHY_FIELDS}
    return {
        **descriptors,
        "cod_cnae": code,
        "cod_secao": rng.choice(["A", "a", "G", "B", ""]),
    }


def _make_registry_files(rng: random.Random) -> dict[str, list[str]]:
    def make_lines(header: list[str], line_ending: str = "") -> list[str]:
        body = []
        for row in (_random_company(rng) for _ in range(25)):
            fields = (
                "NA" if row.get(name) is None else quote(f"{row[name]} ")
                for name in header
            )
            line = ",".join(fields)
            corrupted_lines = ["", line[:-1], f"{line},", f" {line}", f"{line}\r"]
            body.append(rng.choice([line] * 8 + corrupted_lines))
        return [line + line_ending for line in ["", ",".join(header), *body]]

    fields = list(schemas.REGISTRY_FIELDS)
    return {
        "plain.csv": make_lines(fields),
        "crlf.csv": make_lines(["other", *reversed(fields)], "\r"),
        "twice.csv": make_lines([fields[0], fields[1], fields[0]]),
        "blank.csv": ["", "\r"],
    }


def _make_dump_files(rng: random.Random) -> dict[str, list[str]]:
    def make_lines(
        header: list[str], line_ending: str = "", tail: str = ""
    ) -> list[str]:
        records = []
        for row in (_random_establishment(rng) for _ in range(30)):
            fields = [row.get(name) or "" for name in header]
            valid_record = wrap(fields)
            suffix = ",NA" * (len(header) - 1)
            corrupted_records = [
                valid_record + ",NA",
                valid_record[:9],
                valid_record[:5] + '"' + valid_record[5:],
                wrap(fields[1:], len(header)),
                ";".join(fields) + suffix,
                '"' + suffix,
                suffix,
            ]
            records.append(
                rng.choice(
                    [
                        valid_record,
                        valid_record,
                        valid_record,
                        rng.choice(corrupted_records),
                    ]
                )
            )
        return [
            line + line_ending
            for line in ("\n".join([",".join(header), *records]) + tail).split("\n")
        ]

    fields = list(schemas.ESTABLISHMENT_FIELDS)
    return {
        "b plain=1.csv": make_lines(fields),
        "a/crlf.csv": make_lines(["other", *reversed(fields)], "\r"),
        "Ç cut.csv": make_lines([*fields[:5], "cnpj_dv"], tail='\n"""12\n'),
        "semicolon.csv": make_lines([*fields[:3], "uf;cep"], tail="\n"),
        "one_column.csv": ["uf", "PA", "", '"""CE"""'],
        "header_only.csv": ["a,NA"],
        "no_record.csv": ["a,b,c", "1;2;3,NA", "x,na,na", "y,NA,NA "],
    }


def _make_hierarchy_files(rng: random.Random) -> dict[str, list[str]]:
    field_variants = [
        "A",
        " B ",
        '"G"',
        '"a#b"',
        '""x""',
        "NA",
        '" NA "',
        '""',
        "",
        'in"side',
    ]
    lines = [
        "#".join([code or "", *rng.choices(field_variants, k=9)]) + "\r"
        for code in rng.sample(CODES, 8)
    ]
    edge_case_lines = [
        "",
        "111301#short",
        '810099#"lone#2#3#4#5#6#7#S#"',
        '4711301#1#2#3#4#5#6#7#"S#open',
    ]
    return {
        "atividades.csv": [
            "#".join(schemas.HIERARCHY_FIELDS) + "\r",
            *edge_case_lines,
            *lines,
        ]
    }
