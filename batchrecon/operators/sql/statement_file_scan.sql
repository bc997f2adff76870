-- Lower-case .pdf files lying directly in a merchant folder of the landing area.
SELECT path, length, modification_time
FROM statement_files WHERE regexp_full_match(path, '[^/]*/[^/]*/[^/]*[.]pdf');
