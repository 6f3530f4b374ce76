"""Analytics reports, each implemented as a function from DataFrames to a DataFrame.

Unless documented otherwise, reports count every delivery (including duplicates), compare strings
exactly, and treat null as a separate group. Reports by date or time exclude rows without a valid
one. Amounts are ranked and compared in whole cents so that floating-point error cannot break ties.
"""
