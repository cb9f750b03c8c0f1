"""Edge-case dataset for the tests. All data, including the corrupt files, is synthetic."""

import codecs
import math
import random
import zipfile

from scoreatlas.exam import ANALYSIS_COLUMNS, CANDIDATE_ID
from tests.support.builders import (
    make_zip,
    box,
    make_candidate,
    make_correction,
    day,
    make_csv,
    ring,
    make_shapefile,
    square,
)

EDGE_CASE_NUMBERS = (
    "",
    " ",
    "NA",
    "NaN",
    " NaN",
    "-Infinity",
    "1e999",
    "512,3",
    "1d",
    "0x1p3",
    "1_0",
    ".",
    " 7 ",
    "5.",
    ".5e3",
    "-0",
)
EDGE_CASE_FLAGS = ("1", " no ", "FALSE", "Y", "0.0", "", "sim", None)

GEOGRAPHIC_WKT = 'GEOGCS["Base",DATUM["D",SPHEROID["Oval",6378137.0,wide]],UNIT["Degree",0.017],AUTHORITY["X",4000]]'
PROJECTED_WKT = """PROJCS [ "Plana, [UNIT]" ,
    GEOGCS["Base", DATUM["São Tomé", SPHEROID["Oval", 6.378E6, 298.25, AUTHORITY["X", "1"]]], UNIT["Degree", 0.017]],
    PARAMETER["UNIT", 0], UNIT ["Meter", 1, AUTHORITY["X", 2]], AUTHORITY["X", "31983"]]"""


def _make_skewed_candidates(start_id, count, seed):
    """Yield typical candidate records, skewed so that about a third are in one city."""
    rng = random.Random(seed)
    locations = [("001", "AA")] * 4 + [
        ("002", "AA"),
        ("002", "BB"),
        ("010", "BB"),
        ("011", "BB"),
        ("012", "CC"),
    ]
    locations += [("013", "AA"), ("014", None), ("015", "aa")]
    for candidate_id in range(start_id, start_id + count):
        base_score = rng.gauss(500, 60)
        yield make_candidate(
            candidate_id,
            *rng.choice(locations),
            scores=[round(base_score + rng.gauss(0, 40), 1) for _ in range(4)]
            + [rng.choice([None, 0, 400, 600, 1000])],
            attendance=rng.choice(["1111"] * 6 + ["0000", "1101", "1211"]),
            tp_sexo=rng.choice(["F", "M", "f", None]),
            tp_escola=rng.choice(["1", "2", "", None]),
            tp_renda=rng.choice("ABC"),
            nu_idade=rng.choice(["17", "18", "20", "25", "30", "9", "dezoito", None]),
            co_escola=rng.choice([None, *map(str, range(14))]),
        )


def _make_microdata():
    records = list(_make_skewed_candidates(1000, 300, seed=1))
    records += [
        make_candidate(100 + i, "004", "CC", [text, 500, 500, 500, None])
        for i, text in enumerate(EDGE_CASE_NUMBERS)
    ]
    records += [
        make_candidate(200 + i, "002", "AA", 400, trainee=text)
        for i, text in enumerate(EDGE_CASE_FLAGS)
    ]
    records += [
        make_candidate(
            1,
            "003",
            "BB",
            [700, 700, 700, 761.25, 700],
            attendance=["1.0", "01", " 1", "1e0"],
        ),
        make_candidate(2, "003", None, [700, 700, 700, 761.25, 700]),
        make_candidate(3, None, None, 300),
        make_candidate(4, "", "", [-1, 0, 1000, 1234.5, 20]),
        make_candidate(5, " 001", "AA", 512.35),
        make_candidate(6, "001", "AA", 900, attendance=["1", None, "1", "1"]),
        make_candidate(7, "020", "AA", 650),
        make_candidate(8, "021", "AA", 650),
        make_candidate(9, "022", "AA", 650),
        *[
            make_candidate(20 + i, "030", "EE", [0.1, 500 + i, 500, 600 - i * i, None])
            for i in range(3)
        ],
        make_candidate(10, "\U0001f5fa", "AA", 0.1),
    ]
    return records + records[::7] + records[-1:] * 2


def _make_corrections():
    changes = [
        make_correction(50, make_candidate(1, "002", "AA", 111), issued=5),
        make_correction(40, 2, issued=9),
        make_correction(41, make_candidate(2, "003", "BB", 999), issued=1, received=20),
        make_correction(30, 7, issued=2),
        make_correction(
            29,
            make_candidate(7, "099", "ZZ", [1, 2, 3, 4, None]),
            issued=15,
            received=16,
        ),
        make_correction(60, make_candidate(8, "021", "AA", 1), issued=3, received=2.9),
        make_correction(
            61,
            make_candidate(8, "021", "AA", 2, trainee="1"),
            issued=3,
            received=4.0001,
        ),
        make_correction(70, 999_999, issued=4),
        make_correction(80, make_candidate(888_888, "022", "AA", "1e30"), issued=1),
        make_correction(81, make_candidate(888_888, "022", "AA", 650.1), issued=19),
    ]
    return changes + changes[:3]


def _make_wavy_ring(x, y, radius, n_points):
    angles = [-2 * math.pi * i / n_points for i in range(n_points)]
    radii = [
        radius * (1 + 0.1 * math.sin(9 * angle) + 0.02 * math.sin(40 * angle))
        for angle in angles
    ]
    points = [
        (round(x + r * math.cos(angle), 6), round(y + r * math.sin(angle), 6))
        for r, angle in zip(radii, angles)
    ]
    return ring(*points, points[0])


def _make_cities():
    lake_ring = _make_wavy_ring(-2, -2, 0.3, 150)
    ring_with_bump = ring(
        (10, 0), (10, 1), (10.4, 1), (10.5, 1.02), (10.6, 1), (11, 1), (11, 0), (10, 0)
    )
    cities = [
        ("001", "A & <B>", square(0, 0)),
        ("001", None, square(0, 0)),
        ("002", None, [[box(1, 0, 2, 1)[::-1]]]),
        ("002", 'Dois "sul"\n', square(5, -3) + square(7, -3)),
        ("003", "Três", [[box(0, 1, 1, 2)[:-1]]]),
        ("004", "Sem redação", square(2, 0)),
        *[(f"10{i}", "Vazia", square(3 + i, 0)) for i in range(5)],
        ("109", "Ilha vazia", square(20, 20)),
        ("010", "Lago", [[_make_wavy_ring(-2, -2, 0.9, 400), lake_ring[::-1]]]),
        ("011", "Enclave", [[lake_ring[40:-1] + lake_ring[:41]]]),
        ("012", "Laço", [[ring((0, 3), (1.003, 4), (1.003, 3), (0, 4), (0, 3))]]),
        (
            "013",
            "Buraco solto",
            [[box(3, 3, 4, 4), box(5, 3, 5.5, 3.5)[::-1]], [[]], [], [ring((9, 9))]],
        ),
        ("014", "Calombo", [[ring_with_bump, box(10.49, 1.002, 10.51, 1.01)[::-1]]]),
        (
            "015",
            "Repetida",
            [
                [
                    ring(
                        (1, 1),
                        (1, 1),
                        (1, 2),
                        (1.5, 2.001),
                        (1.5, 2.001),
                        (2, 2),
                        (2, 1),
                        (1, 1),
                        (1, 1),
                    )
                ]
            ],
        ),
        ("020", "Sem forma", None),
        ("021", "Forma vazia", []),
        (
            "022",
            "Minúscula",
            [
                [box(-170.000001, 80, -170, 80.000001)],
                [_make_wavy_ring(30, 89, 0.004, 12)],
            ],
        ),
        (None, "Sem código", square(-1, 0)),
        ("", "Código vazio", [[ring((6, 6), (7, 7), (6, 6))]]),
        ("\U0001f5fa", "Fora do plano básico", [[[]]]),
        (
            "Ａ",
            "Largura inteira",
            [[ring((-0.0, 0), (0, -1), (1, -1), (1, -0.0), (-0.0, 0))]],
        ),
    ]
    return [(700 - 7 * i, *city) for i, city in enumerate(cities)]


def _make_states():
    return [
        (
            5,
            "AA",
            "Alfa",
            "Norte",
            [[box(-0.5, -0.5, 4.5, 2.5), box(1.7, -0.2, 2.3, 0.2)[::-1]]],
        ),
        (9, "AA", "Alfa insular", "Sul", [[box(19.5, 19.5, 22, 22)]]),
        (2, "BB", "Beta <b>", "Sul", [[_make_wavy_ring(-1.5, -1.5, 2.9, 500)[:-1]]]),
        (3, "CC", None, None, None),
        (4, "CC", "Gama", "Leste", []),
        (6, "DD", "Sem dados", "Leste", square(9.5, -0.5)),
        (7, None, "Sem sigla", "Oeste", square(2.5, 2.5)),
    ]


def _make_csv_files():
    candidates = list(_make_skewed_candidates(5000, 120, seed=2))
    accented_record = make_candidate(
        5000, "001", "AA", no_municipio_residencia="São João"
    )
    quoted_csv = '"NU_INSCRICAO";"TX_""X""";tx_observacao;TX_OBSERVACAO;\n'
    quoted_csv += '"7";"";"a;""b""";c;\n8\n9;;;;;\n;;;;\n8\n \n"";""""'
    contents = {
        "a/plain.csv": make_csv(candidates[:60]),
        "a/again.csv": make_csv(candidates[:60]),
        "b/latin 100%.csv": make_csv(
            [accented_record, *candidates[50:90]], charset="latin-1", newline="\r\n"
        ),
        "b/marca é+[1].csv": codecs.BOM_UTF8
        + b"\r\n\n"
        + make_csv([accented_record])
        + b"\n\r\n",
        "c/reordered.csv": make_csv(
            candidates[90:], ("extra", *ANALYSIS_COLUMNS[::-1], CANDIDATE_ID)
        )[:-1],
        "c/late.csv": b"NU_ANO;TX_OBSERVACAO\n"
        + b"2022;x\n" * 999
        + "2022;ação\x85\rfim\n".encode("latin-1"),
        "c/quoted.csv": quoted_csv.encode(),
        "d/empty.csv": b"",
        "d/mark only.csv": codecs.BOM_UTF8,
        "d/header only.csv": make_csv([]),
    }
    return [(path, day(len(path) % 3), content) for path, content in contents.items()]


def _make_zip_archives():
    old_csv, new_csv, other_csv = (
        make_csv(_make_skewed_candidates(9000, 40, seed), charset="latin-1")
        for seed in (3, 4, 5)
    )
    uncompressed_zip = make_zip(
        ("fine.txt", b"fine"),
        ("D/data.csv", b"payload"),
        compression=zipfile.ZIP_STORED,
    )
    return [
        (
            "1.zip",
            day(3),
            make_zip(
                ("D/", b""),
                ("D/data.csv", old_csv),
                ("D/data.csv", new_csv),
                ("leia é.txt", b""),
            ),
        ),
        (
            "2.zip",
            day(1),
            make_zip(
                ("D/data.csv", old_csv),
                ("D/_more.CSV", other_csv),
                ("../out.csv", old_csv),
                ("/root.csv", old_csv),
            ),
        ),
        ("3a.zip", day(2), make_zip(("notes..txt", b"a"), ("NOTES..txt", b"A"))),
        ("3b.zip", day(2), make_zip(("notes..txt", b"b"), ("D/../up.txt", b"up"))),
        ("checksum.zip", day(9), uncompressed_zip.replace(b"payload", b"paYload")),
        ("cut.zip", day(9), uncompressed_zip[:-30]),
        ("headless.zip", day(9), uncompressed_zip[20:]),
        ("empty.zip", day(9), make_zip()),
        ("nothing.zip", day(9), b""),
    ]


def _make_shapefiles():
    nested_rings = [
        box(2, 2, 3, 3)[::-1],
        box(0, 0, 9, 9),
        box(1, 1, 4, 4),
        box(0.5, 0.5, 5, 5)[::-1],
        box(20, 0, 21, 1)[::-1],
    ]
    touching_rings = [box(10, 0, 14, 4), ring((10, 2), (12, 1), (12, 3), (10, 2))]
    attributes = {
        "NOME": ["São & João", "Apagada", "", "Toque", "Onda"],
        "GEOCODIGO": ["001", "002", "002", "010", "011"],
    }
    minimal_layer = ([[box(0, 0, 1, 1)]], {"GEOCODIGO": ["013"]})
    files = {
        **make_shapefile(
            "municipios/a",
            [
                nested_rings,
                minimal_layer[0][0],
                None,
                touching_rings,
                [_make_wavy_ring(30, 5, 1, 300)],
            ],
            attributes,
            deleted=[2],
        ),
        **make_shapefile(
            "municipios/b.2",
            minimal_layer[0],
            {"GEOCODIGO": ["012"], "NOME": ["Ação"]},
            charset="utf-8",
            numeric=["GEOCODIGO"],
        ),
        **make_shapefile("municipios/cut", *minimal_layer),
        **make_shapefile("municipios/no_table", *minimal_layer),
        **make_shapefile("municipios/no_shapes", *minimal_layer),
        **make_shapefile(
            "municipios/unequal", minimal_layer[0], {"GEOCODIGO": ["013", "014"]}
        ),
        **make_shapefile("municipios/none", [], {"GEOCODIGO": []}),
        **make_shapefile("outros/lines", *minimal_layer, shape_type=3),
        **make_shapefile(
            "uf/all",
            [[_make_wavy_ring(5, 5, 12, 300)], None, minimal_layer[0][0]],
            {"SIGLA": ["AA", "BB", "ZZ"], "NOME": ["Alfa", "Beta", ""]},
        ),
        "municipios/b.2.cpg": b"UTF-8\r\n",
        "municipios/a.prj": PROJECTED_WKT.encode(),
        "municipios/cut.prj": b"not a coordinate system",
        "uf/all.prj": GEOGRAPHIC_WKT.encode(),
    }
    files["municipios/cut.shp"] = files["municipios/cut.shp"][:-8]
    for missing_path in (
        "municipios/b.2.shx",
        "municipios/no_table.dbf",
        "municipios/no_shapes.shp",
    ):
        del files[missing_path]
    return list(files.items())


def _make_data_dictionary():
    return [
        (9, "tp_sexo", None, "number", "F", "Repetida", 0, 1),
        (1, "tp_sexo", None, "code", "F", "Mulher"),
        (2, "tp_sexo", None, "code", "M", None),
        (3, "tp_escola", None, "code", None, "Sem código"),
        (4, "tp_renda", None, "code", "A", "Baixa"),
        (5, "tp_renda", None, "code", "B", "Baixa"),
        (6, "nu_idade", None, "number", None, None, 10, None),
        (7, "nu_nota_ch", None, "number", None, None, 0, 1000),
        (8, "nu_nota_mt", None, "number", None, None, None, 1000),
        (10, "nu_inscricao", None, "number", None, None, 5, 6),
        (11, "IN_TREINEIRO", None, "code", "0", "Concorre"),
        (12, "co_escola", None, "text"),
    ]


def awkward_tables():
    return {
        "microdata": _make_microdata(),
        "corrections": _make_corrections(),
        "csv_files": _make_csv_files(),
        "zip_archives": _make_zip_archives(),
        "shape_files": _make_shapefiles(),
        "city_boundaries": _make_cities(),
        "state_boundaries": _make_states(),
        "data_dictionary": _make_data_dictionary(),
    }
