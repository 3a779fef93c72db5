"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Operators take a DataFrame and input column
names. Those that add columns overwrite existing columns of the same name and preserve the rest.
"""

from hearthline.functions.evaluation import register_pickle_by_value

register_pickle_by_value(__name__)
