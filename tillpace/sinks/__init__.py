"""Writers of the report tables and pages."""

from tillpace.sinks.pages import page_lines, write_pages
from tillpace.sinks.tables import publish_tables, read_published

__all__ = ["page_lines", "publish_tables", "read_published", "write_pages"]
