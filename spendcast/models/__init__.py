"""Model inputs, boosted trees and evaluation, all on Spark MLlib and DataFrames."""
