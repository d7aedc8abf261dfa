"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, operators read `doc_id` (an integer) and `text`. Added columns replace
input columns of the same name, and all other columns are preserved. A word is a sequence of
characters other than ASCII whitespace.
"""

from gridloom.plans.models import register_module_by_value

register_module_by_value(__name__)
