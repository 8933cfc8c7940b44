"""Menu extraction from OCR output delivered as multiple part files per PDF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from mealgrid.operators import extraction
from mealgrid.operators.layout import TWO_PAGE_LAYOUT, get_layout_boxes
from mealgrid.operators.parts import assemble_documents
from mealgrid.sources.ocr_files import read_part_files
from mealgrid.sources.outputs import OutputTable, prepare_output_dir
from mealgrid.sources.tables import Tables


def assemble_menus(
    spark: SparkSession,
    delivery_dir: str,
    data_dir: str,
    *,
    layout: str = TWO_PAGE_LAYOUT,
    year_rule: str = "next_month",
    output_dir: str | None = None,
) -> DataFrame:
    """Assemble each document from its JSON part files and extract its full menu into ``assembled_menus``.

    Words are read only from ``delivery_dir``. ``ocr_docs`` supplies just the site and the OCR completion time, which
    is the reference date for parsing the heading. If that time is missing or the heading is invalid, dishes are kept
    with a null date. ``parts`` counts a document's responses, including failed ones. A document with unreadable or
    missing parts is extracted from its remaining parts and listed in ``incomplete_documents``.
    """
    tables = Tables(spark, data_dir)
    output = prepare_output_dir(spark, output_dir)
    assembly = assemble_documents(read_part_files(spark, delivery_dir))
    is_incomplete = col("unreadable_parts") + col("missing_parts") > 0
    OutputTable(output / "incomplete_documents").replace(
        assembly.documents().filter(is_incomplete)
    )

    doc_metadata = tables.ocr_docs.select(
        "file_id", "site_id", "finished_at"
    ).distinct()
    scans = assembly.scans(get_layout_boxes(tables.layout_boxes, layout)).join(
        doc_metadata, "file_id", "left"
    )
    dishes = extraction.explode_dated_dishes(
        extraction.add_start_date(scans, to_date("finished_at"), year_rule)
    )
    columns = [
        "file_id",
        "site_id",
        "parts",
        *extraction.GRID_POSITION,
        "menu_date",
        "name",
        "price",
    ]
    return OutputTable(output / "assembled_menus").replace(dishes.select(*columns))
