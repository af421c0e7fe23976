"""Credit-card statement warehouse and spending analytics on Spark.

Landed statement lines are resolved (latest delivery of each file, repeats
removed), cleaned (Brazilian dates and amounts, installment markers, card
suffixes), modelled into a five-table star schema and reported on. See the
README for the list of jobs.
"""
