-- Each statement's pages joined in page order with nothing between them.
SELECT path, string_agg(text, '' ORDER BY page_no) AS text, CAST(COUNT(*) AS INTEGER) AS n_pages
FROM statement_pages GROUP BY path;
