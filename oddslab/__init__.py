"""oddslab: bookmaker-odds analytics and match-outcome modelling on Spark DataFrames.

The library turns a log of odds changes into comparison boards, gap-filled
probability series and audits of closing odds against results; prepares wide
game tables for modelling; and trains, tunes and scores logistic and
boosted-tree models by cross-validated ROC AUC.  Every function takes and
returns Spark DataFrames so the work runs distributed.
"""

__version__ = "0.1.0"
