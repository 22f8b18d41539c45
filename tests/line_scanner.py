"""A model of change-file parsing: a character scanner in plain Python."""
import re, datetime
CODES = [4, 5, 6, 14, 15]
def scan(s):
    fields=[]; i=0; n=len(s)
    while True:
        if i < n and s[i] == '"':
            j=i+1; buf=[]
            while True:
                if j >= n: return None, 'unclosed_quote'
                if s[j] == '"':
                    if j+1 < n and s[j+1] == '"': buf.append('"'); j+=2; continue
                    j+=1; break
                buf.append(s[j]); j+=1
            fields.append(''.join(buf))
            if j == n: return fields, None
            if s[j] != ',': return None, 'field_count'
            i=j+1
        else:
            j=s.find(',', i)
            part = s[i:] if j < 0 else s[i:j]
            if '"' in part: return None, 'field_count'
            fields.append(part)
            if j < 0: return fields, None
            i=j+1
def classify(line):
    s = line[:-1] if line.endswith('\r') else line
    if s == '' or s == 'transaction_id' or s.startswith('transaction_id,'): return 'skipped', None, None
    fields, err = scan(s)
    if err: return 'rejected', err, None
    if len(fields) != 16: return 'rejected', 'field_count', None
    p, d = fields[1], fields[2]
    if not (p == '' or re.fullmatch(r'[0-9]{1,18}', p)): return 'rejected', 'bad_price', None
    dv = None
    if d != '':
        m = re.fullmatch(r'([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})', d)
        try:
            dv = datetime.datetime(*map(int, m.groups())) if m else None
        except ValueError:
            dv = None
        if dv is None: return 'rejected', 'bad_date', None
    if any(len(fields[i]) > 1 for i in CODES): return 'rejected', 'bad_code', None
    rec = list(fields); rec[1] = int(p) if p != '' else None; rec[2] = dv
    return 'accepted', None, rec
