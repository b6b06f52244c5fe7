"""The named jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``census_profile`` profiles ``persons``; ``census_loading`` turns raw upload lines into
tables; ``score_evaluation`` evaluates ``model_scores``; ``income_models`` encodes, splits,
trains, tunes, evaluates and explains income classifiers.
"""
