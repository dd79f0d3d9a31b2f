-- The recipient's 80 fields, in order.
SELECT
    1 AS FileSpecVers, 999001 AS InstituteID, StudyID, person_id AS StudentID,
    Firstname, Middlename, Lastname, Suffix_, SSN,
    DOB_month, DOB_day, DOB_year, Sex, MaritialStatus,
    blank AS MaidenName, blank AS SpouseFname, blank AS SpouseMname, blank AS SpouseLname,
    CitizenStatus, VeteranStatus, HighSchoolType, GraduationYear,
    Ethnicity, white, black, asian, americanindian, nativehaw,
    PermLine1, PermLine2, PermCity, PermState, SPRADDR_ZIP, SPRADDR_NATN_CODE, ResidentofState,
    MailLine1, MailLine2, MailCity, MailState, MailZip,
    Phone1Number, Phone1Type, Phone2Number, Phone2Type, CAMPUSEMAILADDRESS, PreferredEmailAddress,
    blank AS ParentFirstName, blank AS ParentMiddleName, blank AS ParentLastName,
    blank AS ParentSuffix, blank AS ParentAddressLine1, blank AS ParentAddressLine2,
    blank AS ParentAddressCity, blank AS ParentAddressStateorProvince, blank AS ParentAddressZip,
    blank AS ParentCountry_ifnotUSA, blank AS ParentEmail, blank AS ParentPhone,
    blank AS ParentCellPhone, blank AS ParentInternationalPhone,
    blank AS OtherContactFirstName, blank AS OtherContactMiddleName, blank AS OtherContactLastName,
    blank AS OtherContactSuffix, -1 AS RelOtherContacttoStudent,
    blank AS OtherContactAddressLine1, blank AS OtherContactAddressLine2,
    blank AS OtherContactAddressCity, blank AS OthContAddrStateorProvince,
    blank AS OtherContactAddressZip, blank AS OthConCountryifnotUSA, blank AS OtherContactEmail,
    blank AS OtherPhone, blank AS OtherCellPhone,
    blank AS AdditionalContactFirstName, blank AS AdditionalContactMiddleName,
    blank AS AdditionalContactLastName, blank AS AdditionalContactSuffix, blank AS AdditionalPhone,
    -1 AS RelAddlContacttoStudent
FROM (SELECT *, NULL::VARCHAR AS blank FROM extract_fields)
