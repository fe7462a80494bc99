"""Column expressions for cleaning and parsing text, numbers and dates. All of them run inside the JVM.

Several evaluate their argument more than once, so compute expensive expressions in a separate column first.
"""
