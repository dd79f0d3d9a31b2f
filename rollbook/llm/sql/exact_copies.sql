-- Each document's group of equal texts, of which the largest id stays.
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM lowered_documents
WINDOW equal AS (PARTITION BY text)
