FROM records
