"""Generic DataFrame operators, independent of the student data model.

All operators are skew-resistant: the rows of a hot key are never concentrated in a single task.
"""
