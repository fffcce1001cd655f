"""Exact evaluation metrics for many prediction sets at once.

Scored rows contain a ``prediction`` and the ground-truth ``flag``, where 1 is the positive class. Rows for
dual-target tasks also contain the ground-truth ``amount`` and a ``predicted_flag``. The ``by`` columns are
the grouping keys that identify each set. Rows with a null prediction are ignored.
"""
