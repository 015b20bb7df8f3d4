"""A small edge-case test corpus. All data is synthetic, including the malformed records."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
NUMBER = pa.int64()
TIME = pa.timestamp("us", "UTC")
SCHEMAS = {
    "doc_keys": {"doc_id": TEXT, "stage": TEXT},
    "xml_responses": {
        "response_id": NUMBER,
        "doc_id": TEXT,
        "fetched_at": TIME,
        "raw_xml": TEXT,
    },
    "doc_strings": {"doc_id": TEXT, "text": TEXT},
    "caret_files": {
        "doc_id": TEXT,
        "folder": TEXT,
        "written_at": TIME,
        "caret_text": TEXT,
    },
    "annotations": {
        "doc_id": TEXT,
        "annot_set": TEXT,
        "annot_type": TEXT,
        "start_offset": NUMBER,
        "end_offset": NUMBER,
        "annot_id": NUMBER,
        "other": TEXT,
    },
    "lexicon": {"term": TEXT, "annot_type": TEXT, "identifier": TEXT},
    "saved_searches": {
        "search_id": NUMBER,
        "target_type": TEXT,
        "span_op": TEXT,
        "scope_type": TEXT,
        "anchor_ids": pa.list_(TEXT),
        "max_gap": NUMBER,
    },
    "documents": {"doc_id": NUMBER, "text": TEXT},
}

BASE_TIMESTAMP = datetime(2024, 3, 15, tzinfo=UTC)
DOC_IDS = ["", " 7", "7", "7 ", "a/b%20+c", "tab\tkey", "é𝛾", *map(str, range(10, 25))]
WORDS = "AB1,ab1,AB1-2,AB1 kinase,𝛾,é,+,x.,why?,no!,e.g.,(a.),.".split(",")
SEPARATORS = [" ", " ", " ", "  ", "\n", "\r\n", "\t", "\xa0", "", "-"]
TYPES = [
    "gene",
    "gene",
    "cellline",
    "disease",
    "chemical",
    "mutation",
    "species",
    "Gene",
    "",
]
IDENTIFIERS = [
    "672",
    "675",
    "%3672",
    "672%3B675",
    "6720",
    "-",
    "",
    "%",
    "%+1",
    "a+b",
    *"123456789",
]
LABELS = ["A", "a", "B%20c", "", "%C3%A9", "%F0%9D%9B%BE", "%EF%BF%A0", "x%", "a=b"]
PROPERTY_TEMPLATES = [
    *["orig={label}&identifier={identifier}"] * 8,
    "identifier={identifier}&&orig={label}&",
    "identifier=672&orig={label}&identifier={identifier}",
    "orig={label}&identifier=672&identifier",
    "orig=672&xidentifier=672&=nameless",
    "identifier={identifier}&note=tab\tand\nline\\n^",
    "",
]
YEARS = [
    "year=2001",
    "year=2019",
    "year=%32020",
    "year=0999",
    "year=n.d.",
    "year=",
    "year=2001\n",
]

# Spans cluster near these offsets: the document start, cell and block boundaries, and huge values.
BASE_OFFSETS = [
    0,
    1000,
    2**20 - 40,
    3 * 2**20,
    2**24 - 40,
    2**31 - 40,
    2**62,
    2**63 - 200,
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all tables as Parquet under ``folder`` and return its path. Omitted ones are empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[name])), path)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    stages = ("extract", "sentences", "build")
    texts = [None, "", " \n ", "One line", "\nNo title. ", "Ends with a break.\n"]
    texts += [
        make_edge_case_text(rng, rng.choice([10, 40, 700]))
        for _ in DOC_IDS[len(texts) + 2 :]
    ]
    return {
        "doc_keys": [
            (key, stage) for stage in stages for key in rng.choices(DOC_IDS, k=40)
        ],
        "xml_responses": make_edge_case_responses(rng),
        "doc_strings": list(zip(rng.sample(DOC_IDS, len(texts)), texts)),
        "caret_files": make_edge_case_caret_files(rng),
        "annotations": make_edge_case_annotations(rng),
        "lexicon": [
            (term, rng.choice(TYPES), rng.choice(["1", "a&b", None]))
            for term in rng.choices(
                [*WORDS, "", " ", "kinase AB1", "1-2", "-2", "é "], k=40
            )
        ],
        "saved_searches": [
            make_edge_case_search(rng, search_id) for search_id in range(80)
        ],
        "documents": list(enumerate(texts, -2)),
    }


def make_edge_case_text(rng: random.Random, n_words: int) -> str:
    return "".join(
        rng.choice(SEPARATORS) + rng.choice(WORDS) for _ in range(n_words)
    ) + rng.choice(SEPARATORS)


def make_edge_case_properties(rng: random.Random) -> str | None:
    template = rng.choice([*PROPERTY_TEMPLATES, None])
    return template and template.format(
        label=rng.choice(LABELS), identifier=rng.choice(IDENTIFIERS)
    )


def make_edge_case_annotations(
    rng: random.Random, doc_ids: list[str] = DOC_IDS[:-3]
) -> list[tuple]:
    properties_by_key = {}

    def add_row(doc_id, annot_set, annot_type, start, length, properties):
        key = doc_id, annot_set, annot_type, start, start + length, rng.randrange(-1, 4)
        properties_by_key[key] = properties

    for doc_id in doc_ids:
        offsets = sorted({0, *rng.sample(BASE_OFFSETS, 2)})
        for offset in offsets:
            for _ in range(rng.choice([2, 30])):
                start, length = offset + rng.randrange(90), rng.choice([0, 0, 1, 3, 9])
                add_row(
                    doc_id,
                    "pubtator",
                    rng.choice(TYPES),
                    start,
                    length,
                    make_edge_case_properties(rng),
                )
            for annot_type in rng.choices(
                ["sentence", "sentence", "title", "abstract"], k=6
            ):
                annot_set = "scnlp" if annot_type == "sentence" else "section"
                start, length = offset + rng.randrange(0, 60, 10), rng.choice(
                    [0, 20, 40, 70]
                )
                add_row(doc_id, annot_set, annot_type, start, length, "origAnnotID=1")
        for _ in range(rng.randrange(3)):
            add_row(
                doc_id,
                "section",
                "document",
                0,
                rng.choice(offsets) + 120,
                rng.choice(YEARS),
            )
        if rng.random() < 0.2:
            add_row(doc_id, "scnlp", "sentence", 50, offsets[-1], None)
        add_row(
            doc_id, rng.choice(["scnlp", "", "my set"]), "gene", 5, 3, "identifier=672"
        )
    rows = [(*key, properties) for key, properties in properties_by_key.items()]
    return rng.sample(rows, len(rows)) + rng.choices(rows, k=len(rows) // 5)


def make_edge_case_search(rng: random.Random, search_id: int) -> tuple:
    return (
        search_id,
        rng.choice(TYPES),
        rng.choice(["within", "within", "before", "after", "near", "near", "beside"]),
        rng.choice(["sentence", "title", "document", "gene", None]),
        rng.choice(
            [["672", "1", "672"], ["675", None, ""], ["a b", "2", "3"], ["4"], [], None]
        ),
        rng.choice([0, 1, 7, 30, 2000, 2**40, 2**63 - 1, -1, None]),
    )


def make_edge_case_caret_files(rng: random.Random) -> list[tuple]:
    malformed = [
        "",
        "1^pubtator^gene^3",
        "1^pubtator^gene^3^^^",
        "1^pubtator^gene^3^4\r",
        "1^pubtator^gene^ 3^4",
        "x^pubtator^gene^3^4^a^b",
        "1^pubtator^gene^3^9223372036854775808",
    ]
    parseable = [
        "+1^x^^03^4^",
        "-1^pubtator^cellline^3^4^a^b",
        "1^scnlp^gene^0^0^identifier=672\r",
    ]
    files = []
    for doc_id in DOC_IDS:
        rows = [
            row
            for row in make_edge_case_annotations(rng, [doc_id])
            if "\n" not in (row[6] or "")
        ]
        for folder, annot_set in (
            ("om", "section"),
            ("pubtator", "pubtator"),
            ("scnlp", "scnlp"),
        ):
            lines = [caret_line(*row[1:]) for row in rows if row[1] == annot_set]
            lines += rng.sample(parseable, 2) + rng.sample(
                malformed, rng.choice([0, 0, 3])
            )
            text = "\n".join(rng.sample(lines, len(lines))) + rng.choice(
                ["", "\n", "\n\n"]
            )
            text = rng.choice([*[text] * 12, "", "\n", f"***\n{text}", None])
            if text is not None:
                files.append((doc_id, folder, BASE_TIMESTAMP, text))
    return rng.sample(files, len(files))


def caret_line(annot_set, annot_type, start, end, annot_id, properties) -> str:
    return f"{annot_id}^{annot_set}^{annot_type}^{start}^{end}^{properties or ''}"


def annotation_xml(
    annot_id=1, start=0, length=3, kind="Gene", identifier="672", text="AB1"
) -> str:
    return (
        f'<annotation id="{annot_id}"><infon key="identifier">{identifier}</infon>'
        f'<infon key="type">{kind}</infon><location offset="{start}" length="{length}"/>'
        f"<text>{text}</text></annotation>"
    )


def passage_xml(kind: str, offset, text: str, rest: str = "") -> str:
    return (
        f'<passage><infon key="type">{kind}</infon><offset>{offset}</offset>'
        f"<text>{text}</text>{rest}</passage>"
    )


def collection_xml(*passages: str) -> str:
    return f"<collection><source/><document><id>0</id>{''.join(passages)}</document></collection>"


def article_xml(
    title: str = "AB1 in XY.", abstract: str = "It grew.", rest: str = ""
) -> str:
    """Build an article's XML, appending the elements in ``rest`` to the title passage."""
    return collection_xml(
        passage_xml("title", 0, title, rest),
        passage_xml("abstract", len(title) + 1, abstract),
    )


def make_edge_case_bodies() -> list[str | None]:
    valid_xml = article_xml()
    mention = annotation_xml()
    title = passage_xml("title", 0, "T")
    abstract = passage_xml("abstract", 2, "A")
    location = '<location offset="0" length="3"/>'
    return [
        None,
        "",
        "busy",
        "<html><body>busy</body></html>",
        "<html/>",
        "<html>busy</html>",
        "<html><br></html>",
        "<collection/>",
        "<collection><document/></collection>",
        valid_xml[:-1],
        valid_xml + "junk",
        valid_xml + valid_xml,
        valid_xml + "</envelope>",
        valid_xml + "\n<!-- done -->\n",
        valid_xml.replace("collection", "shelf"),
        f'<?xml version="1.0"?>\n<!DOCTYPE collection SYSTEM "absent.dtd">\n<!-- <a> -->{valid_xml}',
        f'<!DOCTYPE collection [<!ELEMENT a ANY><!ENTITY b "]>">]>{valid_xml}',
        f' <?xml version="1.0"?>{valid_xml}',
        valid_xml.replace("><", ">\n  <"),
        article_xml("a &undefined; b"),
        article_xml(" <![CDATA[<b> & ]]>&#120574;&#13; ", "\r\n\t "),
        article_xml(
            rest='<text>later</text><offset>x</offset><infon key="type">abstract</infon>'
        ),
        article_xml(
            rest='<infon key="year"/><infon key="year">2001</infon><infon>bare</infon>'
        ),
        article_xml(rest='<infon key="year"> a&amp;b^c\n</infon>'),
        article_xml(
            rest=annotation_xml(identifier=" ", text=" a+b*c~'é%20 ", kind="ÉA")
        ),
        article_xml(rest=f'<annotation id="+7">{location}</annotation>'),
        article_xml(rest=mention.replace(location, "")),
        article_xml(rest=mention.replace(location, location * 2)),
        article_xml(rest=mention.replace(' id="1"', "")),
        article_xml(rest=annotation_xml(length="3.0")),
        article_xml(rest=annotation_xml(annot_id=2**63)),
        collection_xml(title),
        collection_xml(abstract),
        collection_xml(title, title, abstract),
        collection_xml(title, passage_xml("abstract", "n/a", "A")),
        collection_xml(
            abstract, passage_xml("table", "", "", mention), "<passage/>", title
        ),
        collection_xml(title, "</document><document/><document>", abstract),
        collection_xml(
            title, passage_xml("abstract", 2**40, "").replace("<text></text>", "")
        ),
    ]


def make_edge_case_responses(rng: random.Random) -> list[tuple]:
    def make_random_article() -> str:
        mentions = [
            annotation_xml(
                rng.randrange(5),
                rng.randrange(60),
                rng.randrange(4),
                rng.choice(["Gene", "CellLine", ""]),
                rng.choice(["672", "675", "L:1", "L 2", ""]),
                escape(rng.choice([*WORDS, "", "a&b"])),
            )
            for _ in range(rng.choice([0, 12, 12]))
        ]
        return article_xml(
            make_edge_case_text(rng, 4), make_edge_case_text(rng, 20), "".join(mentions)
        )

    bodies = make_edge_case_bodies() + [make_random_article() for _ in range(50)]
    return [
        (
            response_id,
            rng.choice(DOC_IDS),
            BASE_TIMESTAMP + timedelta(hours=rng.randrange(-4, 2) / 2),
            body,
        )
        for response_id, body in enumerate(rng.sample(bodies, len(bodies)))
    ]
