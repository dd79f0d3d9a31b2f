-- List the school records that name a school other than home. A missing code does not pass.
SELECT * FROM clean_high_schools WHERE school_code <> 'H77777'
