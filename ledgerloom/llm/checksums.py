"""Checksum and format validators that filter out false-positive identifier matches."""

import ipaddress


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return "".join(char for char in text if "0" <= char <= "9")


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment cards and IMEIs (ISO/IEC 7812)."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def is_iban(text: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN (ISO 13616)."""
    compact = text.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(digits: str) -> bool:
    """Validate the 3-7-1 checksum of a nine-digit US bank routing number."""
    return (
        sum(int(digit) * weight for digit, weight in zip(digits, (3, 7, 1) * 3)) % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    """Check that a nine-digit US SSN has a valid area, group and serial number."""
    digits = extract_digits(text)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_french_insurance_number(text: str) -> bool:
    """Validate a French NIR: 13 digits followed by their mod-97 complement."""
    digits = extract_digits(text)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def is_spanish_identity_number(text: str) -> bool:
    """Validate a Spanish DNI: eight digits followed by a mod-23 check letter."""
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(text[:8]) % 23] == text[-1]


def is_ipv4(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Validate an IPv6 address, requiring at least three groups to exclude code like ``a::b``."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3
