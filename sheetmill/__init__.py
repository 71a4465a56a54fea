"""sheetmill: item-catalogue spreadsheets to clean, load-ready master-data tables on Spark."""
