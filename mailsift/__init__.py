"""mailsift: point-in-time spam and phishing analytics on Spark DataFrames.

Every operator takes DataFrames and returns a DataFrame; nothing is collected
except scalars, model coefficients and bounded configuration.
"""

__version__ = "0.1.0"
