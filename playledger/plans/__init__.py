"""Plans: named jobs and reports over a folder of landed tables.

Each ``run_*`` function takes a session and the folder holding the landed
tables and returns the job's result as a DataFrame.
"""
