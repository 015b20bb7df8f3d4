"""Schemas, keys and constants for stand-off annotations and related tables.

An annotation is a half-open span of code points in a document's text. It has a set (its source),
a type (what it labels) and properties, which are encoded in ``other``.
"""

# The stored ``annot_set`` values of the three annotation sets.
SECTION_SET = "section"
MENTION_SET = "pubtator"
SENTENCE_SET = "scnlp"

# The folder in which each set is exchanged and stored.
SECTION_FOLDER = "om"
MENTION_FOLDER = "pubtator"
SENTENCE_FOLDER = "scnlp"
FOLDERS = (SECTION_FOLDER, MENTION_FOLDER, SENTENCE_FOLDER)

# The mention types assigned by named entity recognition.
ENTITY_TYPES = ("gene", "disease", "chemical", "mutation", "species", "cellline")

# The identifiers of the two genes covered by the standard reports.
TARGET_GENES = ("672", "675")

SPAN_COLUMNS = ("doc_id", "start_offset", "end_offset")
ANNOTATION_KEY = (
    "doc_id",
    "annot_set",
    "annot_type",
    "start_offset",
    "end_offset",
    "annot_id",
)
STORED_COLUMNS = (*ANNOTATION_KEY, "other")
TYPED_SPAN_COLUMNS = ("doc_id", "annot_type", "start_offset", "end_offset")
MENTION_KEY = (*TYPED_SPAN_COLUMNS, "annot_id")
CONCEPT_KEY = ("annot_type", "identifier")

ANNOTATION_SCHEMA = (
    "doc_id STRING, annot_set STRING, annot_type STRING, "
    "start_offset BIGINT, end_offset BIGINT, annot_id BIGINT, other STRING"
)
STRING_SCHEMA = "doc_id STRING, text STRING"
RESPONSE_SCHEMA = (
    "response_id BIGINT, doc_id STRING, fetched_at TIMESTAMP, raw_xml STRING"
)
CARET_FILE_SCHEMA = (
    "doc_id STRING, folder STRING, written_at TIMESTAMP, caret_text STRING"
)
