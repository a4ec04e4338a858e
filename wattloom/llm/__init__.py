"""Operators that prepare text corpora for language-model training. Nothing else in wattloom imports them.

Document operators read the columns ``doc_id`` (an integer) and ``text``. All other columns pass through
unchanged, unless the operator overwrites them with an output column of the same name.
"""
