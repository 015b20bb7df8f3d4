"""Parse XML responses into document text, section annotations and entity annotations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.functions import article_xml
from spanloom.functions.properties import format_properties, mention_properties
from spanloom.model import MENTION_SET, SECTION_SET
from spanloom.operators.layout import with_columns_evaluated_once


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response with a body for each document, ignoring failed fetches.

    Spark keeps only the first row per document in each task before the shuffle, so a frequently
    refetched key does not cause skew.
    """
    latest_first_window = Window.partitionBy("doc_id").orderBy(
        F.desc("fetched_at"), F.desc("response_id")
    )
    return (
        responses.filter(F.col("raw_xml").isNotNull())
        .withColumn("age", F.row_number().over(latest_first_window))
        .filter(F.col("age") == 1)
        .drop("age")
    )


def read_passages(responses: DataFrame) -> DataFrame:
    """Replace ``raw_xml`` with its parsed ``passages``, or an error ``reason`` on failure."""
    prepared = with_columns_evaluated_once(
        responses, prepared=article_xml.prepare_body(F.col("raw_xml"))
    )
    parsed = with_columns_evaluated_once(
        prepared, tree=article_xml.parse_body(F.col("prepared"))
    )
    tree = F.col("tree")
    reason = article_xml.body_problem(tree)
    passages = F.when(reason.isNull(), article_xml.passages(tree))
    extracted = with_columns_evaluated_once(parsed, reason=reason, passages=passages)
    return extracted.drop("raw_xml", "prepared", "tree")


def parse_articles(responses: DataFrame) -> DataFrame:
    """Replace ``raw_xml`` with parsed article columns. Invalid responses never fail the job.

    A valid response gets ``status`` S, its ``text``, its ``pub_year``, the ``title`` and
    ``abstract`` spans, and the ``mentions`` of all its passages. An invalid one gets F, the
    first ``reason`` that applies, and nulls.
    """

    def filter_passages(passage_type: str) -> Column:
        return F.filter(
            "passages", lambda passage: passage["passage_type"] == passage_type
        )

    extracted = with_columns_evaluated_once(
        read_passages(responses).withColumnRenamed("reason", "body_problem"),
        titles=filter_passages("title"),
        abstracts=filter_passages("abstract"),
        found=F.flatten("passages.mentions"),
    )
    validated = with_columns_evaluated_once(
        extracted, reason=F.coalesce("body_problem", _article_error_reason())
    )
    is_valid = F.col("reason").isNull()
    title = F.get("titles", 0)
    abstract = F.get("abstracts", 0)
    article_columns = {
        "text": F.concat(title["text"], F.lit(" "), abstract["text"]),
        "pub_year": F.coalesce(title["pub_year"], F.lit("")),
        "title": _span_struct(title["start_offset"], passage_end_offset(title)),
        "abstract": _span_struct(
            abstract["start_offset"], passage_end_offset(abstract)
        ),
        "mentions": F.col("found"),
    }
    return validated.select(
        *(name for name in responses.columns if name != "raw_xml"),
        F.when(is_valid, "S").otherwise("F").alias("status"),
        "reason",
        *(
            F.when(is_valid, value).alias(name)
            for name, value in article_columns.items()
        ),
    )


def plain_articles(strings: DataFrame) -> DataFrame:
    """Parse plain text as an article, with the first line as title and any remainder as abstract."""
    title_end = F.length(F.substring_index("text", "\n", 1))
    return strings.filter(F.col("text").isNotNull()).withColumns(
        {
            "pub_year": F.lit(""),
            "title": _span_struct(F.lit(0), title_end),
            "abstract": F.when(
                F.col("text").contains("\n"),
                _span_struct(title_end + 1, F.length("text")),
            ),
        }
    )


def extract_section_annotations(
    articles: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each article's document, title and abstract rows, with ``passthrough_columns`` first."""

    def build_section(
        annot_id: int, annot_type: str, span: Column, **properties: Column
    ) -> Column:
        return F.struct(
            F.lit(SECTION_SET).alias("annot_set"),
            F.lit(annot_type).alias("annot_type"),
            span["start_offset"].alias("start_offset"),
            span["end_offset"].alias("end_offset"),
            F.lit(annot_id).cast("bigint").alias("annot_id"),
            format_properties(**properties, origAnnotID=F.lit(annot_id)).alias("other"),
        )

    title = F.col("title")
    abstract = F.col("abstract")
    document_span = _span_struct(
        title["start_offset"], F.coalesce(abstract, title)["end_offset"]
    )
    sections = F.array(
        build_section(1, "document", document_span, year=F.col("pub_year")),
        build_section(2, "title", title, parentId=F.lit(1)),
        build_section(3, "abstract", abstract, parentId=F.lit(1)),
    )
    annotations = articles.select(*passthrough_columns, "doc_id", F.inline(sections))
    return annotations.filter(F.col("start_offset").isNotNull())


def extract_entity_annotations(
    articles: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per mention, with ``passthrough_columns`` and its position ``seq_no`` first."""
    mention = F.col("mention")
    exploded = articles.select(
        *passthrough_columns,
        "doc_id",
        F.posexplode("mentions").alias("seq_no", "mention"),
    )
    return exploded.select(
        *passthrough_columns,
        F.col("seq_no").cast("bigint"),
        "doc_id",
        F.lit(MENTION_SET).alias("annot_set"),
        F.lower(mention["type"]).alias("annot_type"),
        mention["start_offset"].alias("start_offset"),
        F.try_add(mention["start_offset"], mention["length"]).alias("end_offset"),
        mention["annot_id"].alias("annot_id"),
        mention_properties(mention["orig"], mention["identifier"]).alias("other"),
    )


def passage_end_offset(passage: Column) -> Column:
    """Return a passage's end offset: its start offset plus its text length in code points."""
    return F.try_add(passage["start_offset"], F.length(passage["text"]))


def _article_error_reason() -> Column:
    n_titles = F.array_size("titles")
    n_abstracts = F.array_size("abstracts")
    has_multiple_locations = F.exists(
        "found", lambda mention: mention["n_locations"] > 1
    )
    has_invalid_offset = F.exists(
        F.concat("titles", "abstracts"),
        lambda passage: passage["start_offset"].isNull(),
    )
    has_invalid_mention = F.exists(
        "found",
        lambda mention: (
            mention["annot_id"].isNull()
            | mention["start_offset"].isNull()
            | mention["length"].isNull()
        ),
    )
    return (
        F.when(n_titles == 0, "no_title")
        .when(n_abstracts == 0, "no_abstract")
        .when((n_titles > 1) | (n_abstracts > 1) | has_multiple_locations, "not_single")
        .when(has_invalid_offset | has_invalid_mention, "bad_number")
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(
        start.cast("bigint").alias("start_offset"),
        end.cast("bigint").alias("end_offset"),
    )
