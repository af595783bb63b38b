"""Column expressions shared by the operators (all JVM built-ins)."""

from heedline.functions.columns import base_wiki, safe_div, strip_ws, wiki_code_of_site

__all__ = ["base_wiki", "safe_div", "strip_ws", "wiki_code_of_site"]
