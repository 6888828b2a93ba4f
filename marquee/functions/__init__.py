"""Column expressions that clean the warehouse's messy text.

Everything here builds native Spark ``Column`` expressions, so the work stays
inside whole-stage code generation. The only Python helpers are the accent
folder (Spark has no Unicode decomposition) and the HTML tree builder used by
the page extraction operators.
"""
