"""Small edge-case datasets. All people, places and malformed values are synthetic."""

import json

import pyarrow.parquet as pq

from carespark.sources.datasets import SCHEMAS
from tests.support import make_bundle, make_timestamp, make_resource


def make_atom_line(
    residue_number,
    atom_name="CA",
    chain="A",
    residue="GLY",
    record="ATOM",
    place="",
    x="0.0",
    b="50.00",
) -> str:
    prefix = f"{record:<6}{1:>5} {atom_name:^4}{place:1}{residue:>3} {chain:1}{residue_number:>4}"
    return f"{prefix}    {x:>8}{0:>8}{0:>8}{1:>6}{b:>6}{'C':>12}"


def header(plain: dict | None = None, **tags) -> str:
    elements = {
        tag.removeprefix("t"): {"vr": "LO", "Value": v if isinstance(v, list) else [v]}
        for tag, v in tags.items()
    }
    return json.dumps({**elements, **(plain or {})})


def _make_catalog_rows():
    def make_image_header(series_uid, instance_number, patient_id="M1", **kwargs):
        return header(
            kwargs.pop("plain", None),
            t0020000E=series_uid,
            t00200013=instance_number,
            t00080018=f"{series_uid}.{instance_number}",
            t00100020=patient_id,
            **kwargs,
        )

    header_with_name = header(
        {"img_max": 999.5},
        t00100010={"Alphabetic": 'Ñu^"Zé"^^'},
        t00100020="",
        t00080008=["A", "TRANSAXIAL"],
        t0020000E="s3",
    )
    times = [
        ("20240229", "235959.5"),
        ("20250229", "101010"),
        ("20250101", "240000"),
        ("20250101", "101060"),
        ("20250101", "1010"),
    ]
    times += [
        ("20250101", "101010."),
        ("20250101", "101010.1234567"),
        ("00000101", "101010"),
        ("2025011", "1101010"),
    ]
    rows = [
        ("vault/tied.dcm", 1, 5, make_image_header("s1", 9, plain={"hash": "b"})),
        ("vault/tied.dcm", 1, 5, make_image_header("s1", 10, plain={"hash": "c"})),
        ("vault/tied.dcm", 1, 5, None),
        ("vault/tied.dcm", 0, 6, make_image_header("s9", 1)),
        (
            "copy.DCM",
            1,
            7,
            make_image_header("s1", 9, "M2", plain={"hash": "b", "img_max": 1000}),
        ),
        (
            "copy.DCM",
            0,
            7,
            make_image_header("s1", 9, "M3", t00080060="CT", t00080020="20240101"),
        ),
        (
            "whole/1.dcm",
            2,
            1,
            make_image_header("s2", 1, t00080060="MR", t0020000D="d"),
        ),
        ("whole/2.dcm", 2, 1, make_image_header("s2", 2, "M2", t0020000D="d")),
        ("unnumbered", 2, 1, header(t0020000E="s4", t00200013=[], t0009100a="x")),
        *[("a,,é_b@IMG:patient5397..dcm", 3, 2, header_with_name)] * 2,
        ("patient5397/cut.dcm", 3, 2, header_with_name[:-1]),
        ("patient5397/trailing.dcm", 3, 2, header_with_name + " x"),
        ("patient5397/quoted.dcm", 3, 2, "{'hash': 'b', 'img_max': 1}"),
        ("list.", 3, 2, f"[{header_with_name}]"),
        ("", 3, 2, "{}"),
        ("null.d-m", 3, 2, "null"),
        (
            "nested",
            3,
            2,
            header(
                t00540220={"00540222": {"Value": [{"00080104": {"Value": ["deep"]}}]}},
                t00082218=[],
                t0008103E="",
            ),
        ),
        *[
            (f"time{n}", 4, 1, header(t00080023=date, t00080033=time))
            for n, (date, time) in enumerate(times)
        ],
    ]
    return [
        (path, make_timestamp(time), length, None, meta)
        for path, time, length, meta in rows
    ]


def _make_bundle_rows():
    def make_patient(resource_id, *mrns, **fields):
        return make_resource(
            "Patient",
            resource_id,
            identifier=[{"system": "urn:example:mrn", "value": mrn} for mrn in mrns],
            **fields,
        )

    def make_claim(resource_id, provider, amount, **fields):
        return make_resource(
            "Claim",
            resource_id,
            provider={"reference": provider},
            patient={"reference": "Patient/ef1"},
            total={"value": amount},
            **fields,
        )

    concept = {"text": "Água +", "coding": [{"code": "c1"}, {}]}
    subject = {"subject": {"reference": "urn:uuid:ef1"}}
    items = [{}, {"productOrService": {"coding": []}}, {"productOrService": concept}]
    first_bundle = make_bundle(
        make_patient(
            "ef1",
            "M1",
            "M2",
            "M2",
            "M3",
            "",
            birthDate="1999",
            address=[{"city": "Sao  X"}],
        ),
        make_patient(None, "M1"),
        make_patient("EF2", "M1", birthDate="19x9", address=[]),
        make_claim(
            "k1",
            "Practitioner?identifier=s|d1",
            10.5,
            item=items,
            insurance=[],
            type={"coding": [{}, {"code": "second"}]},
        ),
        make_claim("k1", "d1", -3, status="active"),
        make_claim("k2", "Practitioner/", "n/a"),
        make_claim("k3", "Practitioner/d2", -3),
        make_claim("k4", "Practitioner/d3", 5, status="cancelled"),
        make_claim("k5", "Practitioner/d4", "7"),
        make_claim(None, "d1", 1),
        make_resource(
            "Condition",
            "k1",
            code=concept,
            clinicalStatus={"coding": [{"code": "active"}]},
            **subject,
        ),
        make_resource("Condition", "n2", code=concept, subject={"reference": "EF2"}),
        make_resource("Condition", "n3", code=concept, subject={"display": "nobody"}),
        make_resource(
            "MedicationRequest",
            "m1",
            status="active",
            medicationCodeableConcept=concept,
            **subject,
        ),
        make_resource(
            "MedicationRequest", "m2", status="active", requester={"display": "someone"}
        ),
        make_resource(
            "Observation", None, code={"coding": []}, valueQuantity={"value": 2}
        ),
    )
    second_bundle = make_bundle(
        make_resource(
            "Practitioner",
            "d1",
            active=False,
            telecom=[{"use": "work"}, {"value": "x"}],
        ),
        make_patient("1a"),
        None,
    )
    files = [
        ("top.json", 1, first_bundle),
        ("incoming/a/b.json", 1, first_bundle),
        ("incoming/c", 0, second_bundle),
        ("history/c", 0, second_bundle),
        ("cut", 9, first_bundle[:-2]),
    ]
    return [(path, make_timestamp(time), text) for path, time, text in files]


def _make_structure_rows():
    chain_lines = [
        make_atom_line(3),
        make_atom_line(2),
        make_atom_line(2),
        make_atom_line(2, residue="ALA"),
        make_atom_line(1, x="8.0"),
        make_atom_line(0, x="-7.999"),
        make_atom_line(-1, x="********"),
        make_atom_line("????"),
    ]
    irregular_lines = [
        make_atom_line(5, record="HETATM", chain=""),
        make_atom_line(4, chain="", place="A"),
        make_atom_line(9, place="B"),
        make_atom_line(7, chain="B")[:27],
        "ATOM",
        "ATOMS",
    ]
    pdb_texts = [
        "\r\n".join(
            [
                "TITLE     ONE",
                "TITLE",
                "HEADER    FIRST",
                "HEADER    SECOND",
                "TITLE    2 TWO",
                *chain_lines,
                *irregular_lines,
            ]
        ),
        "\n".join(
            [
                make_atom_line(1, record="HETATM"),
                "MODEL        2",
                make_atom_line(1),
                "MODELS       3",
                make_atom_line(2),
                "MODEL        1",
                make_atom_line(2, b="50.0"),
                "",
            ]
        ),
        "\n".join(
            [
                "MODEL        1",
                make_atom_line(1, record="HETATM"),
                "MODEL        4",
                make_atom_line(1),
            ]
        ),
        make_atom_line(1, b=""),
    ]
    return [
        (f"s{n}", min(n // 3 + 1, 2), [text, "END"]) for n, text in enumerate(pdb_texts)
    ] + [
        (f"none{n}", sequence_id, pdbs)
        for n, (sequence_id, pdbs) in enumerate(
            [(None, None), (99, []), (2, [None]), (2, [""])]
        )
    ]


def _make_store_row(store_id, city, latitude=1.0):
    return (
        store_id,
        None,
        "Street",
        None,
        city,
        None,
        None,
        latitude,
        1.0,
        None,
        None,
        None,
    )


BOX = (1, 1, 2, 2)
ROWS_BY_DATASET = {
    "catalog_entries": _make_catalog_rows(),
    "bundle_files": _make_bundle_rows(),
    "fold_responses": _make_structure_rows(),
    "ocr_tokens": [
        ("a,,é_b@IMG:patient5397..dcm", word, None, *BOX)
        for word in (" ñU ", "nu", "", None, '"ZÉ"')
    ]
    + [
        ("copy.DCM", "m3", 1.0, *BOX),
        ("copy.DCM", "m3", 1.0, 9, 9, 9, 9),
        ("lost", "m3", 1.0, *BOX),
    ],
    "pii_findings": [
        ("copy.DCM", "Z", 0.5, True, *BOX),
        ("copy.DCM", "B", 0.5, None, *BOX),
        ("copy.DCM", "B", 0.5, True, *BOX),
    ]
    + [("copy.DCM", "A", None, True, *BOX), ("lost", "A", None, None, *BOX)],
    "drugstores": [
        _make_store_row(1, "São X"),
        _make_store_row(2, "São X"),
        _make_store_row(3, None),
        _make_store_row(4, "!"),
        _make_store_row(5, "SÃO X", 99.0),
        _make_store_row(6, "Idle"),
    ],
    "drug_stock": [
        (store_id, 1, name, None, units)
        for store_id in (1, 1, 2, 3, 4, 5, 9)
        for name, units in (("ÁGUA", 2), ("água", -1), (None, 3), ("?", 3), ("b", None))
    ],
    "medicine_requests": [
        (n, make_timestamp(n), city, medicine, 1.0, None)
        for n, (city, medicine) in enumerate(
            (c, m)
            for c in ("Sao X", "sao x", None, "!", "Idle")
            for m in ("Agua", "agxx", "b", "xy", "xyz", None)
        )
    ]
    * 2,
    "dna_sequences": [
        (1, "acgtACGTN" * 4, "TAcgN", [0.4, None, 0.39]),
        (2, None, "ACGTA", [1.0] * 9),
        (3, "A" * 31, None, [0.5]),
        (4, "", "", None),
        (5, "AC", "GT", None),
    ],
}


def write(spark, output_dir, rows_by_dataset: dict) -> str:
    """Write every dataset to ``output_dir`` as Parquet. Datasets missing from ``rows_by_dataset`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            spark.createDataFrame(rows_by_dataset.get(name, []), schema).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
